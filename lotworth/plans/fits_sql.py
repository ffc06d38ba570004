"""Expected results of the fits that have a closed-form solution, as DuckDB SQL queries."""

from lotworth.plans.features_sql import FEATURIZED_LISTINGS
from lotworth.plans.market_sql import (
    CLEANED_LISTINGS,
    INDEX_COLUMNS,
    NUMERIC_COLUMNS,
    unpivot_sql,
)

SINGLE_FEATURE_FITS = f"""
WITH points AS (
    SELECT column_name AS feature, x, selling_price AS y
    FROM {unpivot_sql(FEATURIZED_LISTINGS, f"{NUMERIC_COLUMNS}, {INDEX_COLUMNS}", "x", "DOUBLE")}),
lines AS (
    SELECT feature,
        if(min(x) < max(x) AND min(y) < max(y),
            sign(corr(x, y)) * greatest(abs(corr(x, y)) * stddev_pop(y) - 0.3 * 0.8, 0)
                / (stddev_pop(x) * (1 + 0.3 * 0.2 / stddev_pop(y))),
            0) AS slope,
        avg(y) - slope * avg(x) AS intercept
    FROM points GROUP BY feature)
SELECT feature, slope, intercept, sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse
FROM points JOIN lines USING (feature) GROUP BY ALL
"""

FIT_PER_CAR_NAME = f"""
WITH kept AS {CLEANED_LISTINGS},
planes AS (
    SELECT car_name, count(*) AS row_count, corr(year, km_driven) AS r,
        if(min(year) < max(year) AND min(km_driven) < max(km_driven) AND r ** 2 <= 0.999999,
            1 - r ** 2, NULL) AS independent,
        (regr_slope(selling_price, year)
            - regr_slope(selling_price, km_driven) * regr_slope(km_driven, year))
            / independent AS year_weight,
        (regr_slope(selling_price, km_driven)
            - regr_slope(selling_price, year) * regr_slope(year, km_driven))
            / independent AS km_weight,
        avg(selling_price) - year_weight * avg(year) - km_weight * avg(km_driven) AS intercept
    FROM kept GROUP BY car_name HAVING count(*) >= 30)
SELECT car_name, row_count, intercept, year_weight, km_weight,
    sqrt(avg((selling_price - intercept - year_weight * year - km_weight * km_driven) ** 2)) AS rmse
FROM planes JOIN kept USING (car_name) GROUP BY ALL
"""
