"""DuckDB SQL equivalents of the sales reports and data quality checks."""

from tillhouse.jobs._shared_sql import (
    FACT_CTE,
    SALE_COLUMNS,
    SUMMARY_MEASURES,
    TOTAL_MEASURES,
    priced_sales_sql,
    sales_summary_sql,
)

NET_TOTAL = f"WITH {FACT_CTE} SELECT sale_id, quantity, unit_price, discount_pct, total FROM fact"

SALES_BY_REGION = f"WITH {FACT_CTE} SELECT region, {TOTAL_MEASURES} FROM fact GROUP BY region ORDER BY region NULLS FIRST"

SALES_SUMMARY = f"WITH {FACT_CTE} {sales_summary_sql('fact')}"

TOP_SALES_GROUPS = f"""{SALES_SUMMARY}
ORDER BY total_sold DESC NULLS LAST, region NULLS FIRST, category NULLS FIRST, seller NULLS FIRST LIMIT 5"""

SUMMARY_ROLLUP = f"""WITH {FACT_CTE}
SELECT (3 - grouping(region) - grouping(category) - grouping(seller))::INTEGER AS depth,
    region, category, seller, {SUMMARY_MEASURES}
FROM fact GROUP BY ROLLUP (region, category, seller) HAVING count(*) > 0"""

TOP_SELLERS_PER_REGION = f"""WITH {FACT_CTE},
sellers AS (
    SELECT region, seller, {TOTAL_MEASURES}, sum(sum(total)) OVER (PARTITION BY region) AS region_total
    FROM fact GROUP BY region, seller)
SELECT region, row_number() OVER (PARTITION BY region ORDER BY total_sold DESC, seller)::INTEGER AS place,
    seller, num_sales, total_sold, total_sold::DOUBLE / nullif(region_total, 0)::DOUBLE AS share
FROM sellers WHERE seller IS NOT NULL AND total_sold IS NOT NULL QUALIFY place <= 5"""

MONTHLY_REGION_GROWTH = f"""WITH {FACT_CTE},
months AS (
    SELECT region, date_trunc('month', sale_date)::DATE AS month_start, {TOTAL_MEASURES}
    FROM fact WHERE sale_date IS NOT NULL GROUP BY ALL)
SELECT m.*, p.total_sold AS previous_total,
    (m.total_sold - p.total_sold)::DOUBLE / nullif(abs(p.total_sold), 0)::DOUBLE AS growth
FROM months m LEFT JOIN months p
    ON m.region IS NOT DISTINCT FROM p.region AND p.month_start = m.month_start - INTERVAL 1 MONTH"""

DISCOUNT_COST = f"""WITH {FACT_CTE},
undiscounted AS (
    SELECT region, category, quantity, unit_price, 0 AS discount_pct, discount_pct AS given, total AS net FROM fact)
SELECT region, category, count(*) AS num_sales, count(*) FILTER (given > 0) AS discounted_sales,
    sum(total)::DECIMAL(28, 2) AS gross_amount, sum(net)::DECIMAL(28, 2) AS total_sold,
    (sum(total) - sum(net))::DECIMAL(28, 2) AS discount_amount
FROM {priced_sales_sql("undiscounted")} WHERE total IS NOT NULL AND net IS NOT NULL GROUP BY region, category"""

REGION_PERIOD_REPORT = f"""WITH {FACT_CTE},
days AS (SELECT DATE '2024-03-01' + range::INTEGER AS sale_date FROM range(31))
SELECT sale_date, count(region) AS num_sales, coalesce(sum(total), 0)::DECIMAL(28, 2) AS total_sold,
    coalesce(sum(sum(total)) OVER (ORDER BY sale_date), 0)::DECIMAL(28, 2) AS running_total
FROM days LEFT JOIN (FROM fact WHERE region = 'Velmarca') USING (sale_date) GROUP BY sale_date"""

STAGING_PROFILE = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) AS num_rows, count(*) - count({column}) AS num_nulls,
    count(DISTINCT {column}) AS num_distinct, {empty_or_untrimmed_sql} AS num_untidy FROM staged_sales"""
    for column in SALE_COLUMNS.split(", ")
    for empty_or_untrimmed_sql in [
        (
            f"count(*) FILTER ({column} = '' OR {column} LIKE ' %' OR {column} LIKE '% ')"
            if column in ("region", "category", "product", "seller")
            else "NULL::BIGINT"
        )
    ]
)

REPEATED_SALE_IDS = f"""WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {SALE_COLUMNS}) AS copy_no FROM staged_sales)
SELECT sale_id, count(*) AS num_rows, count(*) FILTER (copy_no = 1) AS num_versions,
    coalesce(sum(total) FILTER (copy_no > 1), 0)::DECIMAL(28, 2) AS copied_amount
FROM {priced_sales_sql("numbered")} WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) > 1"""

REGION_SPELLING_VARIANTS = f"""WITH {FACT_CTE}
SELECT region, first_value(region) OVER (
        PARTITION BY nfc_normalize(lower(trim(region, ' '))) ORDER BY num_sales DESC, region) AS usual_region,
    num_sales, total_sold
FROM (SELECT region, {TOTAL_MEASURES} FROM fact WHERE region IS NOT NULL GROUP BY region) QUALIFY region <> usual_region"""

PRICE_OUTLIERS = f"""WITH {FACT_CTE},
usual AS (
    SELECT product, list_sort(list(unit_price))[(count(*) + 1) // 2] AS usual_price
    FROM fact WHERE unit_price > 0 GROUP BY product)
SELECT sale_id, product, unit_price, usual_price FROM fact JOIN usual USING (product)
WHERE unit_price > usual_price::DECIMAL(30, 2) * 10 OR unit_price::DECIMAL(30, 2) * 10 < usual_price"""
