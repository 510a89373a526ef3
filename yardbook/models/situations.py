"""SQL expressions for game situation features. Nulls are imputed with typical values and outliers are clamped."""

from __future__ import annotations


def fill_and_clamp_sql(
    column: str, fill_value: float, min_value: float, max_value: float
) -> str:
    """Return a SQL expression that fills nulls with `fill_value` and clamps to [`min_value`, `max_value`]."""
    return (
        f"least(greatest(coalesce({column}, {fill_value}), {min_value}), {max_value})"
    )


DOWNS = tuple(f"(down <=> {down})" for down in (2, 3, 4))
DISTANCE = f"ln({fill_and_clamp_sql('ydstogo', 10, 1, 40)} / 10)"
FIELD_POSITION = f"(({fill_and_clamp_sql('yardline_100', 50, 0, 100)} - 50) / 50)"
SECONDS_LEFT = fill_and_clamp_sql("game_seconds_remaining", 1800, 0, 3600)
