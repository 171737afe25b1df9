"""DuckDB SQL equivalent of the query in `fitloom.plans.segments` that does not fit centroids."""

from fitloom.plans.inputs import LISTING_FEATURES
from fitloom.plans.inputs_sql import LISTINGS_CTE, standardize

_SCALED_FEATURES = ", ".join(
    f"{standardize(col, 'listings')} AS {col}" for col in LISTING_FEATURES
)

CATEGORY_COSTS = f"""
WITH {LISTINGS_CTE}, scaled AS (SELECT make, fueltype, aspire, drive, {_SCALED_FEATURES} FROM listings)
SELECT grouped_by, group_value, count(*) AS n_rows,
       count(*) * (var_pop(doors) + var_pop(body) + var_pop(hp) + var_pop(rpm) + var_pop(mpg)) AS wssse
FROM scaled UNPIVOT INCLUDE NULLS (group_value FOR grouped_by IN (make, fueltype, aspire, drive))
GROUP BY grouped_by, group_value"""
