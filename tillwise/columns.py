"""Column names shared by all jobs."""

# Menu items and stores that each get a feature column.
MENU_ITEMS = ("burger", "fries", "salad", "shake")
STORES = ("1", "2", "3", "4", "5", "6", "7", "8", "9")
STORE_PREFIX = "store_"

STORE_FLAGS = tuple(STORE_PREFIX + store for store in STORES)
MEASURES = (*MENU_ITEMS, "hour")
FEATURES = (*MEASURES, *STORE_FLAGS)

# A ticket has one feature row per location and timestamp, so the key needs all three columns.
TICKET_KEY = ("ticket_id", "location", "order_timestamp")
LINE_KEY = ("ticket_id", "item_name")
REQUIRED_COLUMNS = ("ticket_id", "item_name", "location", "order_timestamp")

# Label columns of the fitted models, as they appear in reports.
KMEANS_LABEL = "predict_cluster_kmeans"
GMM_LABEL = "predict_cluster_gmm"

# Number of input rows represented by each row of a pre-aggregated table.
WEIGHT_COLUMN = "n_rows"
