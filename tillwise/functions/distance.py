"""SQL expressions for squared Euclidean distances between feature columns and fixed centres."""

from collections.abc import Sequence

from tillwise.functions.sqltext import double, identifier


def squared_differences(features: Sequence[str], centre: Sequence[float]) -> list[str]:
    """Build a SQL expression for each feature's squared difference from the centre."""
    diffs = [
        f"({identifier(name)} - {double(value)})"
        for name, value in zip(features, centre, strict=True)
    ]
    return [f"{diff} * {diff}" for diff in diffs]


def squared_distance(features: Sequence[str], centre: Sequence[float]) -> str:
    """Build a SQL expression for the squared distance to the centre, summed in feature order."""
    return " + ".join(squared_differences(features, centre))
