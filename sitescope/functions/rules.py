"""Business rules as column expressions: the success label and the spending
measure chosen per category."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitescope.functions.cleaning import label

SUCCESSFUL = "Successful"
POTENTIAL = "Potential"
NOT_SUCCESSFUL = "Not Successful"
# Class order of the success model: index 0, 1, 2 of every probability vector.
CLASSES = (NOT_SUCCESSFUL, POTENTIAL, SUCCESSFUL)

# Adjusted-spending rates per person at mean income, in dollars a year:
# total, housing, healthcare, food and beverages, gas and energy, other.
SPENDING_RATES = {
    "total_spending_adjusted": 64835.0,
    "housing_adjusted": 12188.0,
    "healthcare_adjusted": 10373.0,
    "food_and_beverages_adjusted": 4708.0,
    "gas_and_energy_adjusted": 1320.0,
    "other_spending_adjusted": 36245.0,
}
SPENDING_COLUMNS = tuple(SPENDING_RATES)


def success_label(rating: Column, reviews: Column, sentiment: Column, age: Column) -> Column:
    """Three-class success label; the first matching class wins.

    A comparison with a null is false (SQL three-valued logic inside ``when``);
    a null age counts as 0.
    """
    r, n, s = rating, reviews, sentiment
    a = F.coalesce(age, F.lit(0.0))
    successful = (
        ((r >= 4.4) & (n >= 50) & (s >= 0.7) & (a >= 0.5))
        | ((r >= 4.5) & (s >= 0.6) & (a < 0.2))
        | ((r >= 4.2) & (n >= 200) & (s >= 0.65))
    )
    potential = (
        ((r >= 3.5) & (r < 4.4) & (s >= 0.35) & (n > 10))
        | ((a < 0.3) & (r >= 3.5) & (r < 4.5) & (s >= 0.3))
        | ((a >= 0.5) & (r >= 3.8) & (n >= 20))
        | ((s >= 0.45) & (n >= 30))
    )
    return F.when(successful, SUCCESSFUL).when(potential, POTENTIAL).otherwise(NOT_SUCCESSFUL)


def competitor_spending(category: Column) -> Column:
    """Spending measure for a competitor's category, as training uses it.

    Mapped categories treat a null part as 0; any other category falls back
    to total spending, keeping a null.
    """
    cat = label(category)

    def z(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0.0))

    return (F.when(cat == "restaurant", z("food_and_beverages_adjusted"))
            .when(cat == "retail", z("other_spending_adjusted") + z("total_spending_adjusted"))
            .when(cat == "services", z("healthcare_adjusted") + z("other_spending_adjusted"))
            .when(cat == "office", z("housing_adjusted"))
            .when(cat == "mixed use", z("other_spending_adjusted"))
            .otherwise(F.col("total_spending_adjusted")))


# The tract spending that matches a property's category, as the scoring view names it.
PROPERTY_SPENDING = {
    "restaurant": "demographic_food_spending",
    "retail": "demographic_spending",
    "services": "demographic_healthcare_spending",
    "mixed use": "demographic_housing_spending",
    "office": "demographic_energy_spending",
}


def property_spending(category: Column, spending: Mapping[str, str] = PROPERTY_SPENDING) -> Column:
    """Tract spending measure for a property's category, as scoring uses it.

    ``spending`` names a column for each category; others have none. Deliberately
    a different mapping from :func:`competitor_spending`.
    """
    cat = label(category)
    return F.coalesce(*[F.when(cat == name, F.col(column)) for name, column in spending.items()])
