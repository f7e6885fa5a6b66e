import math


def norm(v, places: int = 9):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(rows, places: int = 9):
    return sorted((tuple(norm(x, places) for x in r) for r in rows), key=repr)
