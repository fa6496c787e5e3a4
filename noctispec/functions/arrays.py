"""SQL expressions for exploding arrays into rows."""


def elements(array: str, index_alias: str, value_alias: str) -> str:
    """Return SQL that explodes an array into one row per element. The array must not be null or empty.

    For a plain ``posexplode``, the optimiser infers a non-empty filter and inlines the whole array
    expression into it. ``posexplode_outer`` returns the same rows without the duplicate computation.
    """
    return f"posexplode_outer({array}) AS ({index_alias}, {value_alias})"
