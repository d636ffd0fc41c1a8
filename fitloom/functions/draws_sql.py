"""Deterministic per-row random values in DuckDB SQL."""


def draw(seed: int, salt_expr: str) -> str:
    """Return SQL that derives a random value from ``row_id``. ``salt_expr`` is a SQL expression."""
    return f"('0x' || md5(row_id || ':{seed}:' || {salt_expr})[1:15])::BIGINT"
