"""Web archives (WARC 1.1) with one gzip member per record: a deduplicating writer and a splittable reader."""
