"""DuckDB SQL equivalent of the discount regression, the only model with an exact solution."""

DISCOUNT_RESPONSE = """SELECT category, count(*) AS num_sales,
    CASE WHEN count(DISTINCT discount_pct) > 1 THEN regr_slope(quantity, discount_pct) END AS slope,
    CASE WHEN count(DISTINCT discount_pct) > 1 THEN regr_intercept(quantity, discount_pct) END AS intercept
FROM staged_sales WHERE quantity > 0 AND discount_pct BETWEEN 0 AND 100 GROUP BY category"""
