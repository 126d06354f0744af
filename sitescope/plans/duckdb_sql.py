"""The same results written as DuckDB SQL over the raw feeds.

Each constant is a complete statement over views named after the raw feeds
(listings, tract_demographics, tract_areas, traffic_counts,
competitor_places, place_type_taxonomy). The tests run them in DuckDB and
compare with the Spark jobs; they restate the rules independently of the
DataFrame code, so a slip in either shows up as a difference.
"""

from __future__ import annotations


def _strip(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _label(x: str) -> str:
    return f"lower({_strip(x)})"


def _nonempty(x: str) -> str:
    return f"CASE WHEN length({_label(x)}) > 0 THEN {_label(x)} END"


_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
_SCIENTIFIC = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TRACT = r"([0-9]+(\.0*)?|([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+]?[0-9]+)"


def _price(x: str) -> str:
    s = _strip(f"replace(replace({x}, '$', ''), ',', '')")
    return f"CASE WHEN regexp_full_match({s}, '{_DECIMAL}') THEN TRY_CAST({s} AS DOUBLE) END"


def _area(x: str) -> str:
    s = _strip(x)
    v = f"(CASE WHEN regexp_full_match({s}, '{_SCIENTIFIC}') THEN TRY_CAST({s} AS DOUBLE) END)"
    return f"CASE WHEN {v} > 0 THEN {v} END"


def _tract_from_number(n: str) -> str:
    return f"CASE WHEN {n} >= 0 AND {n} < 100000000000 THEN lpad(CAST({n} AS VARCHAR), 11, '0') END"


def _tract_from_text(x: str) -> str:
    s = _strip(x)
    d = f"(CASE WHEN regexp_full_match({s}, '{_TRACT}') THEN TRY_CAST({s} AS DOUBLE) END)"
    return (f"CASE WHEN {d} >= 0 AND {d} < 1e11 AND {d} = floor({d}) "
            f"THEN lpad(CAST(CAST({d} AS BIGINT) AS VARCHAR), 11, '0') END")


_RATES = (("total_spending_adjusted", 64835), ("housing_adjusted", 12188),
          ("healthcare_adjusted", 10373), ("food_and_beverages_adjusted", 4708),
          ("gas_and_energy_adjusted", 1320), ("other_spending_adjusted", 36245))


def _spending(income: str, mean: str, pop: str) -> str:
    return ", ".join(f"{income} / {mean} * {rate}.0 * {pop} AS {name}" for name, rate in _RATES)


CATEGORIES_CTE = f"""
categories AS (
  SELECT CAST(row_number() OVER (ORDER BY category_name) AS BIGINT) AS category_id, category_name
  FROM (SELECT DISTINCT {_nonempty('category')} AS category_name FROM listings)
  WHERE category_name IS NOT NULL)"""

BUSINESS_TYPES_CTE = f"""
btypes AS (
  SELECT CAST(row_number() OVER (ORDER BY business_type_name) AS BIGINT) AS business_type_id,
         business_type_name
  FROM (SELECT DISTINCT {_nonempty('type')} AS business_type_name FROM competitor_places)
  WHERE business_type_name IS NOT NULL),
taxonomy AS (
  SELECT {_label('business_type_name')} AS business_type_name,
         min({_label('category_name')}) AS category_name
  FROM place_type_taxonomy GROUP BY 1),
business_types AS (
  SELECT b.business_type_id, b.business_type_name, c.category_id
  FROM btypes b LEFT JOIN taxonomy t USING (business_type_name)
  LEFT JOIN categories c ON c.category_name = t.category_name)"""

AREAS_CTE = f"""
areas AS (
  SELECT census_tract, max(area) AS area FROM (
    SELECT {_tract_from_text('geoid')} AS census_tract, {_area('area_sq_miles')} AS area
    FROM tract_areas) WHERE census_tract IS NOT NULL GROUP BY 1)"""

_DEMO_MEASURES = ("total_population", "median_household_income", "population_density", "american",
                  "african", "asian", "indian", "pacific_islander", "other_race", "mixed_race",
                  "teen", "young_adult", "adult", "senior", *[n for n, _ in _RATES])

DEMOGRAPHICS_CTE = f"""
demo_base AS (
  SELECT d.property_id, d.tract AS census_tract, d.total_population, d.median_household_income,
         CASE WHEN a.area > 0 THEN d.total_population / (a.area * 1e15) * 1000 END AS population_density,
         CAST(d.white_alone AS INTEGER) AS american,
         CAST(d.black_or_african_american_alone AS INTEGER) AS african,
         CAST(d.asian_alone + d.native_hawaiian_and_other_pacific_islander_alone AS INTEGER) AS asian,
         CAST(d.american_indian_and_alaska_native_alone AS INTEGER) AS indian,
         CAST(d.native_hawaiian_and_other_pacific_islander_alone AS INTEGER) AS pacific_islander,
         CAST(d.some_other_race_alone AS INTEGER) AS other_race,
         CAST(d.two_or_more_races AS INTEGER) AS mixed_race,
         CAST(d.age_0_17 AS INTEGER) AS teen, CAST(d.age_18_34 AS INTEGER) AS young_adult,
         CAST(d.age_35_64 AS INTEGER) AS adult, CAST(d.age_65_plus AS INTEGER) AS senior
  FROM (SELECT *, {_tract_from_number('census_tract')} AS tract FROM tract_demographics) d
  LEFT JOIN areas a ON a.census_tract = d.tract
  WHERE d.tract IS NOT NULL),
demo_mean AS (SELECT avg(median_household_income) AS m FROM demo_base),
demo_rows AS (
  SELECT b.*, {_spending('b.median_household_income', 'demo_mean.m', 'b.total_population')}
  FROM demo_base b, demo_mean),
demo_medians AS (
  SELECT {', '.join(f'quantile_disc({c}, 0.5) AS {c}' for c in _DEMO_MEASURES)} FROM demo_rows),
dim_demographics AS (
  SELECT CAST(r.census_tract AS BIGINT) AS demographic_id, r.census_tract,
         {', '.join(f'coalesce(r.{c}, m.{c}) AS {c}' for c in _DEMO_MEASURES)}
  FROM (SELECT * FROM demo_rows
        QUALIFY row_number() OVER (PARTITION BY census_tract ORDER BY property_id) = 1) r,
       demo_medians m)"""

TRAFFIC_CTE = """
traffic_rows AS (
  SELECT * FROM (SELECT DISTINCT * FROM traffic_counts)
  QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY distance_to_station_m) = 1),
traffic_means AS (
  SELECT avg(distance_to_station_m / 1000.0) AS km, avg(back_aadt) AS back,
         avg(ahead_aadt) AS ahead FROM traffic_rows),
traffic_filled AS (
  SELECT t.property_id, coalesce(t.nearest_station, 'Unknown') AS nearest_station,
         coalesce(t.distance_to_station_m / 1000.0, m.km) AS km,
         coalesce(t.back_aadt, m.back) AS back, coalesce(t.ahead_aadt, m.ahead) AS ahead
  FROM traffic_rows t, traffic_means m),
dim_traffic AS (
  SELECT property_id AS traffic_id, property_id, nearest_station, km AS distance_to_station_km,
         back + ahead AS total_aadt, 1.0 / (km + 1.0) AS foot_traffic_proxy,
         (back + ahead) / 2.0 AS combined_traffic_accessibility
  FROM traffic_filled)"""

PROPERTIES_CTE = f"""
latest_listings AS (
  SELECT * FROM listings
  QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY listed_at DESC) = 1),
clean_listings AS (
  SELECT l.property_id, {_price('l.price')} AS price, CAST(abs(l.square_foot) AS INTEGER) AS square_foot,
         c.category_id, l.address, l.city, l.state, l.zip_code, l.property_link,
         l.latitude, l.longitude, l.listed_at
  FROM latest_listings l LEFT JOIN categories c ON c.category_name = {_label('l.category')}),
property_tracts AS (
  SELECT property_id, {_tract_from_number('min(census_tract)')} AS census_tract
  FROM tract_demographics WHERE census_tract IS NOT NULL GROUP BY property_id),
dim_properties AS (
  SELECT p.property_id, coalesce(p.price, 0) AS price, p.category_id,
         coalesce(p.square_foot, 0) AS square_foot,
         CASE WHEN p.price IS NOT NULL AND p.square_foot > 0
              THEN round(p.price / p.square_foot, 2) END AS price_per_sqft,
         p.address, p.city, p.state, p.zip_code, p.property_link,
         coalesce(p.latitude, 0) AS latitude, coalesce(p.longitude, 0) AS longitude,
         CASE WHEN p.square_foot > 5000 THEN 'Large' WHEN p.square_foot > 3000 THEN 'Medium'
              ELSE 'Small' END AS size_category,
         d.demographic_id, t.census_tract,
         CASE WHEN tr.property_id IS NOT NULL THEN p.property_id END AS traffic_id, p.listed_at
  FROM clean_listings p LEFT JOIN property_tracts t USING (property_id)
  LEFT JOIN dim_demographics d ON d.census_tract = t.census_tract
  LEFT JOIN dim_traffic tr ON tr.property_id = p.property_id)"""

COMPETITORS_CTE = f"""
latest_places AS (
  SELECT * FROM competitor_places
  QUALIFY row_number() OVER (PARTITION BY competitor_id ORDER BY scraped_at DESC) = 1),
competitor_base AS (
  SELECT p.competitor_id, p.property_id, p.name, b.business_type_id, p.rating,
         p.user_ratings_total,
         coalesce(p.rating * p.user_ratings_total / (p.user_ratings_total + 1.0), 0.0) AS weighted_rating,
         coalesce((p.top_review_sentiment + p.low_review_sentiment) / 2.0, p.top_review_sentiment,
                  p.low_review_sentiment, 0.0) AS aggregate_sentiment,
         p.business_age, p.latitude, p.longitude,
         p.distance_to_station / 1000.0 AS distance_to_station_km,
         1.0 / (p.distance_to_station / 1000.0 + 1.0) AS foot_traffic_proxy,
         p.tract AS census_tract, p.total_population, p.total_aadt, p.median_household_income,
         CASE WHEN a.area > 0 THEN p.total_population / a.area END AS population_per_sq_mile,
         p.scraped_at
  FROM (SELECT *, {_tract_from_text('census_tract')} AS tract FROM latest_places) p
  LEFT JOIN areas a ON a.census_tract = p.tract
  LEFT JOIN business_types b ON b.business_type_name = {_label('p.type')}),
competitor_mean AS (SELECT avg(median_household_income) AS m FROM competitor_base),
competitors AS (
  SELECT c.competitor_id, c.property_id, c.name, c.business_type_id, c.rating,
         c.user_ratings_total, c.weighted_rating, c.aggregate_sentiment, c.business_age,
         c.latitude, c.longitude, c.distance_to_station_km, c.foot_traffic_proxy,
         {_spending('c.median_household_income', 'competitor_mean.m', 'c.total_population')},
         c.census_tract, c.total_population, c.total_aadt, c.median_household_income,
         c.population_per_sq_mile, c.scraped_at
  FROM competitor_base c, competitor_mean)"""

ROLLUP_CTE = """
rollup AS (
  SELECT property_id, count(*) AS competitor_count, avg(rating) AS avg_competitor_rating,
         avg(aggregate_sentiment) AS avg_competitor_sentiment,
         avg(business_age) AS avg_competitor_age,
         avg(weighted_rating) AS avg_competitor_weighted_rating
  FROM competitors WHERE property_id IS NOT NULL GROUP BY property_id)"""

VIEW_CTE = """
competitor_view AS (
  SELECT c.competitor_id, c.property_id, c.business_type_id, c.weighted_rating,
         c.aggregate_sentiment, c.business_age, c.rating, c.user_ratings_total,
         c.distance_to_station_km, c.foot_traffic_proxy, c.total_spending_adjusted,
         c.food_and_beverages_adjusted, c.healthcare_adjusted, c.housing_adjusted,
         c.gas_and_energy_adjusted, c.other_spending_adjusted, c.total_population,
         c.median_household_income, c.total_aadt, c.census_tract, b.category_id, k.category_name
  FROM competitors c JOIN business_types b USING (business_type_id)
  JOIN categories k ON k.category_id = b.category_id)"""

PROPERTY_VIEW_CTE = """
property_view AS (
  SELECT p.property_id, p.latitude, p.longitude, p.square_foot, p.price_per_sqft, p.size_category,
         k.category_name AS property_category, t.total_aadt, t.foot_traffic_proxy,
         t.combined_traffic_accessibility, d.total_population, d.population_density,
         d.median_household_income, d.total_spending_adjusted AS demographic_spending,
         d.housing_adjusted AS demographic_housing_spending,
         d.food_and_beverages_adjusted AS demographic_food_spending,
         d.healthcare_adjusted AS demographic_healthcare_spending,
         d.gas_and_energy_adjusted AS demographic_energy_spending,
         coalesce(r.competitor_count, 0) AS competitor_count, r.avg_competitor_rating,
         r.avg_competitor_sentiment, r.avg_competitor_age, r.avg_competitor_weighted_rating
  FROM dim_properties p LEFT JOIN categories k USING (category_id)
  LEFT JOIN dim_traffic t ON t.traffic_id = p.traffic_id
  LEFT JOIN dim_demographics d ON d.demographic_id = p.demographic_id
  LEFT JOIN rollup r ON r.property_id = p.property_id)"""

LABEL_EXPR = """CASE
  WHEN (rating >= 4.4 AND user_ratings_total >= 50 AND aggregate_sentiment >= 0.7 AND coalesce(business_age, 0) >= 0.5)
    OR (rating >= 4.5 AND aggregate_sentiment >= 0.6 AND coalesce(business_age, 0) < 0.2)
    OR (rating >= 4.2 AND user_ratings_total >= 200 AND aggregate_sentiment >= 0.65) THEN 'Successful'
  WHEN (rating >= 3.5 AND rating < 4.4 AND aggregate_sentiment >= 0.35 AND user_ratings_total > 10)
    OR (coalesce(business_age, 0) < 0.3 AND rating >= 3.5 AND rating < 4.5 AND aggregate_sentiment >= 0.3)
    OR (coalesce(business_age, 0) >= 0.5 AND rating >= 3.8 AND user_ratings_total >= 20)
    OR (aggregate_sentiment >= 0.45 AND user_ratings_total >= 30) THEN 'Potential'
  ELSE 'Not Successful' END"""

WAREHOUSE_CTES = [CATEGORIES_CTE, BUSINESS_TYPES_CTE, AREAS_CTE, DEMOGRAPHICS_CTE, TRAFFIC_CTE,
              PROPERTIES_CTE, COMPETITORS_CTE]


def with_ctes(*ctes: str) -> str:
    """A WITH clause of the given common table expressions."""
    return "WITH " + ",".join(ctes) + "\n"


CATEGORY_DIMENSION_SQL = with_ctes(CATEGORIES_CTE) + "SELECT * FROM categories"
BUSINESS_TYPE_DIMENSION_SQL = with_ctes(CATEGORIES_CTE, BUSINESS_TYPES_CTE) + "SELECT * FROM business_types"
TRACT_DIMENSION_SQL = with_ctes(AREAS_CTE, DEMOGRAPHICS_CTE) + "SELECT * FROM dim_demographics"
TRAFFIC_DIMENSION_SQL = with_ctes(TRAFFIC_CTE) + "SELECT * FROM dim_traffic"
PROPERTY_DIMENSION_SQL = with_ctes(*WAREHOUSE_CTES) + "SELECT * FROM dim_properties"
COMPETITOR_TABLE_SQL = with_ctes(*WAREHOUSE_CTES) + "SELECT * FROM competitors"
COMPETITOR_ROLLUP_SQL = with_ctes(*WAREHOUSE_CTES, ROLLUP_CTE) + "SELECT * FROM rollup"
COMPETITOR_VIEW_SQL = with_ctes(*WAREHOUSE_CTES, VIEW_CTE) + "SELECT * FROM competitor_view"
PROPERTY_VIEW_SQL = with_ctes(*WAREHOUSE_CTES, ROLLUP_CTE, PROPERTY_VIEW_CTE) + "SELECT * FROM property_view"
PROPERTY_COST_AND_COMPETITION_SQL = with_ctes(*WAREHOUSE_CTES, ROLLUP_CTE) + """
SELECT p.property_id, p.price_per_sqft, p.size_category, coalesce(r.competitor_count, 0) AS competitor_count,
       r.avg_competitor_weighted_rating
FROM dim_properties p LEFT JOIN rollup r USING (property_id)"""
SUCCESS_LABELS_SQL = with_ctes(*WAREHOUSE_CTES, VIEW_CTE) + f"""
SELECT competitor_id, {LABEL_EXPR} AS success_label FROM competitor_view"""
SUCCESS_LABEL_COUNTS_SQL = with_ctes(*WAREHOUSE_CTES, VIEW_CTE) + f"""
SELECT success_label, count(*) AS competitor_count, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT {LABEL_EXPR} AS success_label FROM competitor_view) GROUP BY success_label"""
COMPETITOR_SPENDING_SQL = with_ctes(*WAREHOUSE_CTES, VIEW_CTE) + f"""
SELECT competitor_id, category_name, CASE {_label('category_name')}
  WHEN 'restaurant' THEN coalesce(food_and_beverages_adjusted, 0)
  WHEN 'retail' THEN coalesce(other_spending_adjusted, 0) + coalesce(total_spending_adjusted, 0)
  WHEN 'services' THEN coalesce(healthcare_adjusted, 0) + coalesce(other_spending_adjusted, 0)
  WHEN 'office' THEN coalesce(housing_adjusted, 0)
  WHEN 'mixed use' THEN coalesce(other_spending_adjusted, 0)
  ELSE total_spending_adjusted END AS spending_adjusted
FROM competitor_view"""
PROPERTY_SPENDING_EXPR = f"""CASE {_label('property_category')}
  WHEN 'restaurant' THEN demographic_food_spending WHEN 'retail' THEN demographic_spending
  WHEN 'services' THEN demographic_healthcare_spending
  WHEN 'mixed use' THEN demographic_housing_spending
  WHEN 'office' THEN demographic_energy_spending END"""
PROPERTY_SPENDING_SQL = with_ctes(*WAREHOUSE_CTES, ROLLUP_CTE, PROPERTY_VIEW_CTE) + f"""
SELECT property_id, property_category, {PROPERTY_SPENDING_EXPR} AS spending_adjusted FROM property_view"""
BUSINESS_TYPE_CODES_SQL = with_ctes(*WAREHOUSE_CTES, VIEW_CTE) + """
SELECT business_type_id, CAST(row_number() OVER (ORDER BY business_type_id) - 1 AS INTEGER) AS business_type_encoded
FROM (SELECT DISTINCT business_type_id FROM competitor_view)"""
COMPETITOR_COUNT_PER_ROW_SQL = with_ctes(*WAREHOUSE_CTES, VIEW_CTE) + """
SELECT competitor_id, property_id,
       CASE WHEN property_id IS NOT NULL THEN count(*) OVER (PARTITION BY property_id) END AS competitor_count
FROM competitor_view"""
COMPETITORS_BY_CATEGORY_SQL = with_ctes(*WAREHOUSE_CTES, VIEW_CTE) + f"""
SELECT category_name, count(*) AS competitors, count(DISTINCT property_id) AS properties,
       avg(rating) AS mean_rating, avg(weighted_rating) AS mean_weighted_rating,
       avg(CASE WHEN {LABEL_EXPR} = 'Successful' THEN 1.0 ELSE 0.0 END) AS successful_share
FROM competitor_view GROUP BY category_name"""
TRACT_MARKET_SUMMARY_SQL = with_ctes(*WAREHOUSE_CTES) + """,
per_property AS (
  SELECT property_id, count(*) AS c, sum(weighted_rating) AS s, count(weighted_rating) AS n
  FROM competitors WHERE property_id IS NOT NULL GROUP BY property_id)
SELECT p.census_tract, count(*) AS properties, count(p.price_per_sqft) AS priced_properties,
       avg(p.price_per_sqft) AS mean_price_per_sqft, coalesce(sum(pp.c), 0) AS competitors,
       CASE WHEN sum(pp.n) > 0 THEN sum(pp.s) / sum(pp.n) END AS mean_weighted_rating,
       max(d.median_household_income) AS median_household_income,
       max(d.population_density) AS population_density
FROM dim_properties p LEFT JOIN per_property pp USING (property_id)
LEFT JOIN dim_demographics d ON d.demographic_id = p.demographic_id
WHERE p.census_tract IS NOT NULL GROUP BY p.census_tract"""
TAXONOMY_COVERAGE_SQL = f"""
WITH latest AS (
  SELECT {_nonempty('type')} AS business_type_name FROM competitor_places
  QUALIFY row_number() OVER (PARTITION BY competitor_id ORDER BY scraped_at DESC) = 1),
labelled AS (SELECT * FROM latest WHERE business_type_name IS NOT NULL),
known AS (SELECT DISTINCT {_label('business_type_name')} AS business_type_name FROM place_type_taxonomy)
SELECT business_type_name, count(*) AS places, count(*) / (SELECT count(*) FROM labelled) AS share
FROM labelled WHERE business_type_name NOT IN (SELECT business_type_name FROM known)
GROUP BY business_type_name"""
TRACT_AREA_COVERAGE_SQL = with_ctes(AREAS_CTE) + f""",
named AS (
  SELECT {_tract_from_number('census_tract')} AS census_tract, 1 AS d, 0 AS c FROM tract_demographics
  UNION ALL SELECT {_tract_from_text('census_tract')}, 0, 1 FROM competitor_places)
SELECT n.census_tract, sum(d) AS demographic_rows, sum(c) AS competitor_rows,
       bool_or(a.area IS NOT NULL) AS has_area
FROM named n LEFT JOIN areas a USING (census_tract)
WHERE n.census_tract IS NOT NULL GROUP BY n.census_tract"""
_LISTING_REASONS = f"""list_filter([
  CASE WHEN category IS NULL OR length({_strip('category')}) = 0 THEN 'category' END,
  CASE WHEN latitude IS NULL OR longitude IS NULL OR (latitude = 0 AND longitude = 0)
         OR latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180 THEN 'location' END,
  CASE WHEN regexp_matches(price, '[0-9]')
        AND NOT regexp_full_match({_strip("replace(replace(price, '$', ''), ',', '')")}, '{_DECIMAL}')
       THEN 'price' END,
  CASE WHEN square_foot IS NULL OR square_foot = 0 THEN 'square_foot' END], lambda x: x IS NOT NULL)"""
LISTING_QUARANTINE_SQL = f"""
SELECT property_id, listed_at, min(reasons) AS reasons, count(*) AS copies
FROM (SELECT property_id, listed_at, {_LISTING_REASONS} AS reasons FROM listings)
WHERE len(reasons) > 0 GROUP BY property_id, listed_at"""
COMPETITOR_PLACE_QUARANTINE_SQL = f"""
SELECT competitor_id, scraped_at, min(reasons) AS reasons, count(*) AS copies
FROM (SELECT competitor_id, scraped_at, list_filter([
  CASE WHEN property_id IS NULL THEN 'property' END,
  CASE WHEN rating IS NOT NULL AND (rating < 1 OR rating > 5) THEN 'rating' END,
  CASE WHEN user_ratings_total < 0 THEN 'reviews' END,
  CASE WHEN (top_review_sentiment IS NOT NULL AND (top_review_sentiment < -1 OR top_review_sentiment > 1))
         OR (low_review_sentiment IS NOT NULL AND (low_review_sentiment < -1 OR low_review_sentiment > 1))
       THEN 'sentiment' END,
  CASE WHEN census_tract IS NOT NULL AND ({_tract_from_text('census_tract')}) IS NULL THEN 'tract' END,
  CASE WHEN type IS NULL OR length({_strip('type')}) = 0 THEN 'type' END], lambda x: x IS NOT NULL) AS reasons
  FROM competitor_places)
WHERE len(reasons) > 0 GROUP BY competitor_id, scraped_at"""
CURRENT_LISTINGS_SQL = f"""
SELECT property_id, {_price('price')} AS price, CAST(abs(square_foot) AS INTEGER) AS square_foot,
       {_label('category')} AS category_name, latitude, longitude, listed_at
FROM listings WHERE len({_LISTING_REASONS}) = 0
QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY listed_at DESC) = 1"""
RATING_HISTOGRAM_SQL = with_ctes(*WAREHOUSE_CTES, VIEW_CTE) + """,
r AS (SELECT rating FROM competitor_view WHERE rating IS NOT NULL),
b AS (SELECT min(rating) AS lo, max(rating) AS hi, (max(rating) - min(rating)) / 20 AS w FROM r),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(20) t(i)),
assigned AS (
  SELECT CASE WHEN b.w = 0 THEN 0 ELSE
           (SELECT max(bins.bin) FROM bins WHERE b.lo + bins.bin * b.w <= r.rating) END AS bin
  FROM r, b)
SELECT bins.bin,
       CASE WHEN b.w = 0 THEN b.lo ELSE b.lo + bins.bin * b.w END AS lower,
       CASE WHEN b.w = 0 THEN b.lo ELSE b.lo + (bins.bin + 1) * b.w END AS upper,
       (SELECT count(*) FROM assigned a WHERE a.bin = bins.bin) AS count
FROM bins, b"""


def _null_counts_sql() -> str:
    from sitescope.sources.feeds import FEEDS, SCHEMAS

    parts = []
    for table in FEEDS:
        for field in SCHEMAS[table].fields:
            parts.append(f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, "
                         f"count(*) AS rows, count(*) - count({field.name}) AS nulls FROM {table}")
    return "\nUNION ALL\n".join(parts)


NULL_COUNTS_PER_FEED_SQL = _null_counts_sql()


def _scaled(x: str, stats: str) -> str:
    return (f"CASE WHEN {stats}.hi_{x} = {stats}.lo_{x} THEN CASE WHEN {x} IS NOT NULL THEN 0.0 END "
            f"ELSE ({x} - {stats}.lo_{x}) / ({stats}.hi_{x} - {stats}.lo_{x}) END")


def _minmax(cols: tuple[str, ...], source: str) -> str:
    return "SELECT " + ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in cols) + f" FROM {source}"


_PF_SCALED = ("spending_adjusted", "median_household_income", "total_aadt", "population_density",
              "spending_per_capita", "traffic_weighted_spending")

PROPERTY_FEATURES_CTE = f"""
pf_codes AS (
  SELECT property_category, CAST(row_number() OVER (ORDER BY property_category) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT property_category FROM property_view WHERE property_category IS NOT NULL)),
pf_raw AS (
  SELECT v.property_id, v.latitude, v.longitude, v.price_per_sqft, v.property_category,
         v.total_population, v.foot_traffic_proxy, coalesce(v.competitor_count, 0) AS competitor_count,
         coalesce(v.avg_competitor_rating, 0) AS avg_competitor_rating,
         coalesce(v.avg_competitor_sentiment, 0) AS avg_competitor_sentiment,
         coalesce(v.avg_competitor_age, 0) AS avg_competitor_age, v.avg_competitor_weighted_rating,
         CAST(CASE WHEN v.competitor_count > 0 THEN 1 ELSE 0 END AS INTEGER) AS has_competitors,
         coalesce(s.spend, 0) AS spending_adjusted,
         coalesce(s.spend / (v.total_population + 1.0), 0) AS spending_per_capita,
         coalesce(s.spend * v.foot_traffic_proxy, 0) AS traffic_weighted_spending,
         coalesce(c.code, (SELECT CAST(count(*) AS INTEGER) FROM pf_codes)) AS business_type_encoded,
         v.median_household_income, v.total_aadt, v.population_density
  FROM property_view v
  JOIN (SELECT property_id, {PROPERTY_SPENDING_EXPR} AS spend FROM property_view) s USING (property_id)
  LEFT JOIN pf_codes c ON c.property_category = v.property_category),
pf_stats AS ({_minmax(_PF_SCALED, 'pf_raw')}),
property_features AS (
  SELECT property_id, latitude, longitude, price_per_sqft, property_category, total_population,
         foot_traffic_proxy, competitor_count, avg_competitor_rating, avg_competitor_sentiment,
         avg_competitor_age, avg_competitor_weighted_rating, has_competitors,
         {', '.join(f'{_scaled(c, "pf_stats")} AS {c}' for c in _PF_SCALED[:1] + _PF_SCALED[4:])},
         business_type_encoded,
         {', '.join(f'{_scaled(c, "pf_stats")} AS {c}' for c in _PF_SCALED[1:4])}
  FROM pf_raw, pf_stats)"""

_FEATURES = [*WAREHOUSE_CTES, ROLLUP_CTE, PROPERTY_VIEW_CTE, PROPERTY_FEATURES_CTE]

DENSITY_CTE = """
pf_area AS (
  SELECT *, coalesce(CASE WHEN population_density <> 0 THEN total_population / population_density END, 0.0)
           AS estimated_area FROM property_features),
pf_density AS (
  SELECT *, coalesce(CASE WHEN estimated_area <> 0 THEN competitor_count / estimated_area END, 0.0) * 1000.0
           AS competitor_density FROM pf_area),
density_stats AS (SELECT min(competitor_density) AS lo_competitor_density,
                         max(competitor_density) AS hi_competitor_density,
                         min(avg_competitor_sentiment) AS lo_avg_competitor_sentiment,
                         max(avg_competitor_sentiment) AS hi_avg_competitor_sentiment FROM pf_density),
saturation AS (
  SELECT property_id,
         """ + _scaled("competitor_density", "density_stats") + """ AS competitor_density_scaled,
         """ + _scaled("avg_competitor_sentiment", "density_stats") + """ AS sentiment_scaled
  FROM pf_density, density_stats)"""

PROPERTY_FEATURES_SQL = with_ctes(*_FEATURES) + "SELECT * FROM property_features"
COMPETITOR_DENSITY_SQL = with_ctes(*_FEATURES, DENSITY_CTE) + """
SELECT property_id, estimated_area, competitor_density FROM pf_density"""
MARKET_SATURATION_SQL = with_ctes(*_FEATURES, DENSITY_CTE) + """
SELECT property_id, competitor_density_scaled, sentiment_scaled,
       10.0 * competitor_density_scaled * (1.0 - sentiment_scaled) AS market_saturation_index
FROM saturation"""
TRANSFORMED_TRAFFIC_SQL = with_ctes(*_FEATURES) + """
SELECT property_id, ln(1 + total_aadt) * foot_traffic_proxy AS transformed_traffic FROM property_features"""
EXPECTED_FOOT_TRAFFIC_SQL = with_ctes(*_FEATURES) + """,
eft AS (SELECT property_id, 0.4 * foot_traffic_proxy + 0.3 * ln(1 + total_aadt) + 0.2 * population_density
               + 0.1 * competitor_count AS raw FROM property_features),
eft_stats AS (SELECT min(raw) AS lo, max(raw) AS hi FROM eft)
SELECT property_id, raw AS raw_expected_foot_traffic,
       CASE WHEN hi > lo THEN 1 + (raw - lo) / (hi - lo) * 99 END AS expected_foot_traffic_score
FROM eft, eft_stats"""
_NO_COMPETITOR = """
nc AS (SELECT *, CASE WHEN price_per_sqft <> 0 THEN 1.0 / ln(1 + price_per_sqft) END AS cheap
       FROM property_features WHERE competitor_count = 0)"""


def _clip(x: str, lo: int, hi: int) -> str:
    return f"CASE WHEN ({x}) < {lo} THEN {lo}.0 WHEN ({x}) > {hi} THEN {hi}.0 ELSE ({x}) END"


RESCORE_CLIPPED_SQL = with_ctes(*_FEATURES, _NO_COMPETITOR) + f"""
SELECT property_id,
  {_clip('100.0 * (0.4 * cheap + 0.3 * median_household_income + 0.3 * foot_traffic_proxy)', 1, 100)}
    AS recalc_business_suitability_score,
  {_clip('10.0 * (0.5 * median_household_income + 0.3 * foot_traffic_proxy + 0.2 * total_aadt)', 1, 10)}
    AS recalc_longevity_score,
  0.5 * spending_adjusted + 0.3 * foot_traffic_proxy + 0.2 * median_household_income AS raw_category_fit_score,
  {_clip('0.5 * spending_adjusted + 0.3 * foot_traffic_proxy + 0.2 * median_household_income', 1, 10)}
    AS recalc_category_fit_score,
  10.0 * (0.5 * population_density + 0.5 * spending_adjusted) AS recalc_market_saturation_index
FROM nc"""
_RAW_RESCORE = """
raw_rescore AS (SELECT property_id, property_category,
  100.0 * (0.35 * cheap + 0.25 * median_household_income + 0.2 * foot_traffic_proxy + 0.2 * population_density)
    AS raw_business_suitability_score,
  10.0 * (0.4 * median_household_income + 0.3 * foot_traffic_proxy + 0.2 * total_aadt + 0.1 * population_density)
    AS raw_longevity_score,
  10.0 * (0.4 * spending_adjusted + 0.3 * foot_traffic_proxy + 0.2 * median_household_income
          + 0.1 * population_density) AS raw_category_fit_score,
  0.5 * population_density + 0.5 * spending_adjusted AS raw_market_saturation_index
FROM nc)"""
RESCORE_RAW_SQL = with_ctes(*_FEATURES, _NO_COMPETITOR, _RAW_RESCORE) + """
SELECT property_id, raw_business_suitability_score, raw_longevity_score, raw_category_fit_score,
       raw_market_saturation_index FROM raw_rescore"""
NO_COMPETITOR_SHORTLIST_SQL = with_ctes(*_FEATURES, _NO_COMPETITOR, _RAW_RESCORE) + """
SELECT property_category, CAST(rank AS INTEGER) AS rank, property_id, raw_business_suitability_score FROM (
  SELECT *, row_number() OVER (PARTITION BY property_category
                               ORDER BY raw_business_suitability_score DESC, property_id) AS rank
  FROM raw_rescore WHERE raw_business_suitability_score IS NOT NULL AND property_category IS NOT NULL)
WHERE rank <= 10"""
COMPETITOR_PRESENCE_SQL = with_ctes(*_FEATURES) + """
SELECT has_competitors, count(*) AS properties FROM property_features GROUP BY has_competitors"""
MAP_CENTRE_SQL = with_ctes(*_FEATURES) + """
SELECT count(*) AS points, avg(latitude) AS centre_latitude, avg(longitude) AS centre_longitude
FROM property_features
WHERE price_per_sqft > 0 AND competitor_count > 0 AND total_aadt IS NOT NULL
  AND foot_traffic_proxy IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)"""

_REVIEW = ("rating", "user_ratings_total", "aggregate_sentiment", "business_age", "weighted_rating")
DESCRIBE_MEASURES_SQL = with_ctes(*WAREHOUSE_CTES, VIEW_CTE) + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure, count({m}) AS count, avg({m}) AS mean, stddev_samp({m}) AS stddev, "
    f"min({m}) AS min, quantile_cont({m}, 0.25) AS q25, quantile_cont({m}, 0.5) AS q50, "
    f"quantile_cont({m}, 0.75) AS q75, max({m}) AS max FROM competitor_view" for m in _REVIEW)
_LABELLED = f"""
labelled AS (SELECT {LABEL_EXPR} AS success_label, rating, aggregate_sentiment, user_ratings_total,
                    coalesce(business_age, 0) AS business_age FROM competitor_view)"""
_GROUP_MEASURES = ("rating", "aggregate_sentiment", "user_ratings_total", "business_age")
SUCCESS_GROUP_STATS_SQL = with_ctes(*WAREHOUSE_CTES, VIEW_CTE, _LABELLED) + "\n" + "\nUNION ALL\n".join(
    f"SELECT success_label, '{m}' AS measure, avg({m}) AS mean, stddev_samp({m}) AS stddev, "
    f"quantile_cont({m}, 0.5) AS median FROM labelled GROUP BY success_label" for m in _GROUP_MEASURES)
_AGE0 = """
rc AS (SELECT rating, aggregate_sentiment, user_ratings_total, coalesce(business_age, 0) AS business_age
       FROM competitor_view)"""


def _corr(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    defined = (f"count(*) FILTER (WHERE {both}) >= 2 AND var_samp({a}) FILTER (WHERE {both}) > 0 "
               f"AND var_samp({b}) FILTER (WHERE {both}) > 0")
    value = "1.0" if a == b else f"greatest(-1.0, least(1.0, corr({a}, {b}) FILTER (WHERE {both})))"
    return f"SELECT '{a}' AS measure_a, '{b}' AS measure_b, CASE WHEN {defined} THEN {value} END FROM rc"


REVIEW_CORRELATIONS_SQL = with_ctes(*WAREHOUSE_CTES, VIEW_CTE, _AGE0) + "\n" + "\nUNION ALL\n".join(
    _corr(a, b) for a in _GROUP_MEASURES for b in _GROUP_MEASURES)
FILL_DENSITY_MEDIAN_SQL = with_ctes(*WAREHOUSE_CTES, VIEW_CTE) + """,
dens AS (SELECT v.competitor_id, v.census_tract,
                CASE WHEN a.area > 0 THEN v.total_population / (a.area * 1e15) END AS density
         FROM competitor_view v LEFT JOIN areas a USING (census_tract)),
m AS (SELECT quantile_cont(density, 0.5) AS m FROM dens)
SELECT competitor_id, CASE WHEN density IS NULL OR census_tract IS NULL THEN m.m ELSE density END
         AS population_density,
       (density IS NULL OR census_tract IS NULL) AS filled
FROM dens, m"""

CATEGORY_MARKET_SUMMARY_SQL = with_ctes(*_FEATURES, DENSITY_CTE) + """,
eft AS (SELECT property_id, 0.4 * foot_traffic_proxy + 0.3 * ln(1 + total_aadt) + 0.2 * population_density
               + 0.1 * competitor_count AS raw FROM property_features),
eft_stats AS (SELECT min(raw) AS lo, max(raw) AS hi FROM eft),
scored AS (
  SELECT f.property_category, f.competitor_count, f.price_per_sqft,
         CASE WHEN hi > lo THEN 1 + (e.raw - lo) / (hi - lo) * 99 END AS eft_score,
         10.0 * s.competitor_density_scaled * (1.0 - s.sentiment_scaled) AS msi
  FROM property_features f JOIN eft e USING (property_id) JOIN saturation s USING (property_id), eft_stats)
SELECT property_category, count(*) AS properties, count(*) FILTER (WHERE competitor_count = 0)
         AS without_competitors, avg(price_per_sqft) AS mean_price_per_sqft,
       avg(eft_score) AS mean_expected_foot_traffic, avg(msi) AS mean_market_saturation
FROM scored WHERE property_category IS NOT NULL GROUP BY property_category"""

# Great-circle distance in km between p and c.
_KM = """2 * 6371 * asin(least(1, sqrt(sin(radians(c.latitude - p.latitude) / 2) ^ 2
  + cos(radians(p.latitude)) * cos(radians(c.latitude)) * sin(radians(c.longitude - p.longitude) / 2) ^ 2)))"""

TRADE_AREA_SQL = with_ctes(*WAREHOUSE_CTES) + f""",
places AS (
  SELECT c.latitude, c.longitude, c.weighted_rating, k.category_id
  FROM competitors c LEFT JOIN business_types b USING (business_type_id)
  LEFT JOIN categories k ON k.category_id = b.category_id),
pairs AS (
  SELECT p.property_id, c.weighted_rating, {_KM} AS km, coalesce(c.category_id = p.category_id, false) AS rival
  FROM dim_properties p, places c WHERE p.latitude <> 0 AND p.longitude <> 0),
found AS (
  SELECT property_id, count(*) FILTER (WHERE km <= 1) AS competitors_1km,
         count(*) FILTER (WHERE km <= 1 AND rival) AS rivals_1km,
         avg(weighted_rating) FILTER (WHERE km <= 1 AND rival) AS rival_mean_rating,
         min(km) FILTER (WHERE rival) AS nearest_rival_km
  FROM pairs GROUP BY property_id)
SELECT p.property_id, f.competitors_1km, f.rivals_1km, f.rival_mean_rating, f.nearest_rival_km
FROM dim_properties p LEFT JOIN found f USING (property_id)"""

LISTING_HISTORY_SQL = f"""
WITH versions AS (
  SELECT property_id, listed_at, {_price('min(price)')} AS price,
         row_number() OVER w AS version, lead(listed_at) OVER w AS relisted
  FROM listings GROUP BY property_id, listed_at WINDOW w AS (PARTITION BY property_id ORDER BY listed_at)),
ends AS (
  SELECT v.*, (SELECT min(removed_at) FROM listing_removals r
               WHERE r.property_id = v.property_id AND r.removed_at >= v.listed_at) AS removed,
         lag(price) OVER (PARTITION BY property_id ORDER BY version) AS before FROM versions v)
SELECT property_id, CAST(version AS INTEGER) AS version, listed_at, least(relisted, removed) AS valid_to,
       CASE WHEN relisted <= coalesce(removed, relisted) THEN 'relisted' WHEN removed IS NOT NULL THEN 'removed' END AS ended_by,
       (epoch_us(least(relisted, removed)) - epoch_us(listed_at)) / 86400e6 AS days_on_market, price,
       CASE WHEN before <> 0 THEN price / before - 1 END AS price_change
FROM ends"""

LISTING_STATUS_SQL = with_ctes(*WAREHOUSE_CTES) + f""",
notices AS (
  SELECT property_id, removed_at, {_nonempty('min(reason)')} AS reason
  FROM listing_removals GROUP BY property_id, removed_at
  QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY removed_at DESC) = 1)
SELECT p.property_id, p.price, p.square_foot, p.listed_at, n.property_id IS NULL AS is_active,
       n.removed_at, n.reason AS removal_reason
FROM dim_properties p LEFT JOIN notices n ON n.property_id = p.property_id AND n.removed_at >= p.listed_at"""

_CATEGORY_SPENDING = {"mixed use": "housing_adjusted", "office": "gas_and_energy_adjusted",
                      "restaurant": "food_and_beverages_adjusted", "retail": "total_spending_adjusted",
                      "services": "healthcare_adjusted"}

TRACT_CATEGORY_GAP_SQL = with_ctes(*WAREHOUSE_CTES, VIEW_CTE) + ", spending AS (" + " UNION ALL ".join(
    f"SELECT census_tract, '{name}' AS category_name, {column} AS category_spending FROM dim_demographics"
    for name, column in _CATEGORY_SPENDING.items()) + """),
gaps AS (
  SELECT s.*, (SELECT count(*) FROM competitor_view v WHERE v.census_tract = s.census_tract
               AND v.category_name = s.category_name) AS competitors FROM spending s)
SELECT *, category_spending / (competitors + 1) AS spending_per_competitor,
       CASE WHEN category_spending IS NOT NULL THEN CAST(row_number() OVER (
         PARTITION BY category_name ORDER BY category_spending / (competitors + 1) DESC NULLS LAST, census_tract) AS INTEGER)
       END AS gap_rank
FROM gaps"""

MISSING_PRICES_SQL = with_ctes(*WAREHOUSE_CTES) + """,
priced AS (SELECT * FROM dim_properties WHERE price_per_sqft <> 0),
by_tract AS (SELECT category_id, census_tract, median(price_per_sqft) AS m, count(*) AS n FROM priced GROUP BY ALL),
by_category AS (SELECT category_id, median(price_per_sqft) AS m, count(*) AS n FROM priced GROUP BY ALL),
every AS (SELECT median(price_per_sqft) AS m, count(*) AS n FROM priced)
SELECT p.property_id, coalesce(t.m, c.m, e.m) AS estimated_price_per_sqft, coalesce(t.n, c.n, e.n) AS comparables,
       CASE WHEN t.n > 0 THEN 'tract' WHEN c.n > 0 THEN 'category' WHEN e.n > 0 THEN 'all' END AS basis
FROM dim_properties p LEFT JOIN by_tract t ON t.category_id = p.category_id AND t.census_tract = p.census_tract
LEFT JOIN by_category c ON c.category_id = p.category_id, every e
WHERE coalesce(p.price_per_sqft, 0) = 0"""

# Takes the model's weight of the category as its one parameter.
CATEGORY_RECOMMENDATION_SQL = with_ctes(*WAREHOUSE_CTES, ROLLUP_CTE, VIEW_CTE, PROPERTY_VIEW_CTE) + """,
options AS (
  SELECT property_id, 'mixed use' AS category_name, demographic_housing_spending AS s FROM property_view
  UNION ALL SELECT property_id, 'office', demographic_energy_spending FROM property_view
  UNION ALL SELECT property_id, 'restaurant', demographic_food_spending FROM property_view
  UNION ALL SELECT property_id, 'retail', demographic_spending FROM property_view
  UNION ALL SELECT property_id, 'services', demographic_healthcare_spending FROM property_view),
near AS (
  SELECT property_id, category_name, count(*) AS n, avg(aggregate_sentiment) AS a FROM competitor_view GROUP BY ALL),
found AS (
  SELECT o.property_id, o.category_name, coalesce(o.s, 0) AS s, coalesce(n.n, 0) AS n, coalesce(n.a, 0) AS a
  FROM options o LEFT JOIN near n ON n.property_id = o.property_id AND n.category_name = o.category_name),
ranged AS (
  SELECT *, min(s) OVER w AS s0, max(s) OVER w AS s1, min(a) OVER w AS a0, max(a) OVER w AS a1, max(n) OVER w AS n1
  FROM found WINDOW w AS (PARTITION BY category_name)),
scaled AS (
  SELECT property_id, category_name, n, n1, CASE WHEN s1 > s0 THEN (s - s0) / (s1 - s0) ELSE 0 END AS s,
         CASE WHEN a1 > a0 THEN (a - a0) / (a1 - a0) ELSE 0 END AS a, CAST(? AS DOUBLE) AS type_weight FROM ranged),
raw AS (
  SELECT *, type_weight * s + 0.3 * a + CASE WHEN n1 > 0 THEN 0.2 * n / n1 ELSE 0 END AS score FROM scaled)
SELECT property_id, category_name, n AS competitor_count, s AS spending_scaled, a AS sentiment_scaled, type_weight,
       score AS raw_category_fit_score,
       CASE WHEN max(score) OVER () > min(score) OVER ()
            THEN 1 + (score - min(score) OVER ()) / (max(score) OVER () - min(score) OVER ()) * 9 END AS category_fit_score,
       CAST(row_number() OVER (PARTITION BY property_id ORDER BY score DESC, category_name) AS INTEGER) AS category_rank
FROM raw"""

SPENDING_CAPTURE_SQL = with_ctes(*WAREHOUSE_CTES, VIEW_CTE) + ", spending AS (" + " UNION ALL ".join(
    f"SELECT census_tract, '{name}' AS category_name, coalesce({column}, 0) AS amount FROM dim_demographics"
    for name, column in _CATEGORY_SPENDING.items()) + f"""),
middles AS (
  SELECT census_tract, avg(latitude) AS latitude, avg(longitude) AS longitude FROM dim_properties
  WHERE latitude <> 0 AND longitude <> 0 GROUP BY census_tract),
demand AS (SELECT * FROM spending JOIN middles USING (census_tract)),
rivals AS (
  SELECT c.latitude, c.longitude, v.weighted_rating, v.category_name
  FROM competitor_view v JOIN competitors c USING (competitor_id)),
pulls AS (
  SELECT census_tract, category_name, sum((1 + weighted_rating) / (1 + km) ^ 2) AS pull
  FROM (SELECT p.census_tract, c.category_name, c.weighted_rating, {_KM} AS km FROM middles p, rivals c) WHERE km <= 10
  GROUP BY ALL),
sites AS (
  SELECT p.*, k.category_name, 1 + coalesce((SELECT avg(weighted_rating) FROM competitor_view v
                                             WHERE v.category_name = k.category_name), 0) AS weight
  FROM dim_properties p JOIN categories k USING (category_id)
  WHERE latitude <> 0 AND longitude <> 0 AND category_name IN (SELECT category_name FROM spending)),
reached AS (
  SELECT p.property_id, c.census_tract, c.category_name, c.amount, p.weight, {_KM} AS km
  FROM sites p JOIN demand c ON c.category_name = p.category_name),
won AS (
  SELECT property_id, count(*) AS n, sum(amount) AS amount,
         sum(amount * weight / (1 + km) ^ 2 / (weight / (1 + km) ^ 2 + coalesce(pull, 0))) AS captured
  FROM reached LEFT JOIN pulls USING (census_tract, category_name) WHERE km <= 10 GROUP BY property_id)
SELECT p.property_id, CASE WHEN s.property_id IS NOT NULL THEN coalesce(n, 0) END AS tracts,
       CASE WHEN s.property_id IS NOT NULL THEN coalesce(amount, 0) END AS reachable_spending,
       CASE WHEN s.property_id IS NOT NULL THEN coalesce(captured, 0) END AS captured_spending
FROM dim_properties p LEFT JOIN sites s USING (property_id) LEFT JOIN won USING (property_id)"""

_SURROUNDINGS = ("total_aadt", "foot_traffic_proxy", "median_household_income", "total_population")

COMPARABLE_BUSINESSES_SQL = with_ctes(*WAREHOUSE_CTES, ROLLUP_CTE, VIEW_CTE, PROPERTY_VIEW_CTE) + f""",
ranges AS (SELECT {", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in _SURROUNDINGS)} FROM competitor_view),
pairs AS (
  SELECT p.property_id, competitor_id, {LABEL_EXPR} AS success_label,
         sqrt({" + ".join(f"coalesce(((p.{c} - v.{c}) / nullif(hi_{c} - lo_{c}, 0)) ^ 2, 0)" for c in _SURROUNDINGS)}) AS distance
  FROM property_view p JOIN competitor_view v ON v.category_name = p.property_category, ranges
  WHERE {" AND ".join(f"p.{c} IS NOT NULL AND v.{c} IS NOT NULL" for c in _SURROUNDINGS)})
SELECT property_id, CAST(row_number() OVER w AS INTEGER) AS rank, competitor_id, distance, success_label
FROM pairs WINDOW w AS (PARTITION BY property_id ORDER BY round(distance, 12), competitor_id) QUALIFY rank <= 10"""

DUPLICATE_PLACES_SQL = f"""
WITH RECURSIVE p AS (
  SELECT competitor_id, latitude, longitude, regexp_replace({_nonempty('name')}, '\\s+', ' ', 'g') AS name FROM competitor_places
  QUALIFY row_number() OVER (PARTITION BY competitor_id ORDER BY scraped_at DESC) = 1),
links AS (SELECT p.competitor_id AS a, c.competitor_id AS b FROM p JOIN p c ON c.name = p.name WHERE {_KM} <= 0.1),
reach AS (SELECT competitor_id AS a, competitor_id AS b FROM p UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b)
SELECT a AS competitor_id, min(b) AS business_id, count(*) AS places FROM reach GROUP BY a"""
