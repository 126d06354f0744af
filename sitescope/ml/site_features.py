"""One definition of the nine site features for competitors and properties.

Both sides bring the same raw inputs; category codes, medians and ranges are fitted
on the training competitors, saved with the model and applied to every row scored
later, so that a prediction never depends on which other rows are scored with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.functions import rules
from sitescope.ml.models import known, training_medians
from sitescope.operators.stats import minmax_stats, scaled
from sitescope.plans.features import SITE9
from sitescope.plans.views import VIEW_SPENDING
from sitescope.plans.warehouse import DEMOGRAPHIC_AREA_SCALE, DEMOGRAPHIC_DENSITY_FACTOR

CODE = "business_type_encoded"
MEASURES = tuple(name for name in SITE9 if name != CODE)


def _raw_features(rows: DataFrame, category: str, density: Column) -> DataFrame:
    """Unscaled features and ``category`` from columns named as in the property view."""
    rows = rows.withColumns({"category": F.col(category), "population_density": density,
                             "competitor_count": F.coalesce(F.col("competitor_count"), F.lit(0)),
                             "spending_adjusted": rules.property_spending(F.col(category))})
    return rows.withColumns({
        "spending_per_capita": F.try_divide("spending_adjusted", F.col("total_population") + 1.0),
        "traffic_weighted_spending": F.col("spending_adjusted") * F.col("foot_traffic_proxy")})


def competitor_inputs(categorised: DataFrame, rollup: DataFrame) -> DataFrame:
    """Raw site features of categorised competitors, people per square mile as density."""
    rows = (categorised.withColumns({name: F.col(column) for name, column in VIEW_SPENDING.items()})
            .join(rollup.select("property_id", "competitor_count"), "property_id", "left"))
    return _raw_features(rows, "category_name", F.col("population_per_sq_mile")).select(
        "competitor_id", "census_tract", "rating", "user_ratings_total", "aggregate_sentiment", "business_age",
        "category", *MEASURES)


def property_inputs(view: DataFrame) -> DataFrame:
    """Raw site features of the properties of the scoring view, in the same units."""
    per_mile = F.col("population_density") * (DEMOGRAPHIC_AREA_SCALE / DEMOGRAPHIC_DENSITY_FACTOR)
    return _raw_features(view, "property_category", per_mile).select("property_id", "category", *MEASURES)


class SiteFeatures:
    """Fitted category codes, medians and ranges."""

    def __init__(self, codes: dict[str, int], medians: dict[str, float], ranges: dict[str, tuple[float, float]]):
        self.codes, self.medians, self.ranges = codes, medians, ranges

    @classmethod
    def fit(cls, train: DataFrame) -> SiteFeatures:
        """Categories are few, so their codes are kept as a mapping."""
        names = [r[0] for r in train.where("category is not null").select("category").distinct().orderBy("category").collect()]
        ranges = minmax_stats(train, MEASURES)
        return cls({name: i for i, name in enumerate(names)}, training_medians(train, MEASURES),
                   {c: (float(lo or 0), float(hi or 0)) for c, (lo, hi) in ranges.items()})

    def apply(self, rows: DataFrame) -> DataFrame:
        """Replace the raw measures of ``rows`` by the nine model features. Categories not
        seen in training share one code."""
        code = F.coalesce(*[F.when(F.col("category") == name, F.lit(i)) for name, i in self.codes.items()],
                          F.lit(len(self.codes)))
        filled = rows.withColumns({c: known(c, self.medians[c]) for c in MEASURES})
        return filled.withColumns({CODE: code, **{c: scaled(c, *self.ranges[c]) for c in MEASURES}}).drop("category")

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """The fitted values as tables to save with a model."""
        return {"category_codes": spark.createDataFrame(list(self.codes.items()), "category string, code int"),
                "feature_ranges": spark.createDataFrame(
                    [(c, self.medians[c], *self.ranges[c]) for c in MEASURES],
                    "feature string, median double, least double, most double")}

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SiteFeatures:
        codes = {r["category"]: r["code"] for r in spark.read.parquet(f"{path}/category_codes").collect()}
        rows = spark.read.parquet(f"{path}/feature_ranges").collect()
        return cls(codes, {r["feature"]: r["median"] for r in rows}, {r["feature"]: (r["least"], r["most"]) for r in rows})
