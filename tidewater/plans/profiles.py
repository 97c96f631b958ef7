"""Jobs over the landed profile table (``profile_store``) and the country lookup."""

import os

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import profiles as P, reconcile
from tidewater.operators.messages import with_profile
from tidewater.operators.publish import encode_profile_json as encode
from tidewater.plans.messages import parse_profile_json, parsed_messages
from tidewater.plans.responses import responses_to_profile_table
from tidewater.plans.streams import land_profiles_by_day
from tidewater.schemas import MESSAGE_POSITION
from tidewater.sinks.tables import read_current, replace_table
from tidewater.sinks.workspace import new_run_dir, stager
from tidewater.sources import read_table


def store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "profile_store")


def profile_quality_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls and rule failures of every column per UTC day of landing."""
    return P.profile_quality_trend(land_profiles_by_day(spark, tables_dir))


def reconcile_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each profile record with the number of responses, messages and landed rows that hold it."""
    return reconcile.reconcile_stages(responses_to_profile_table(spark, tables_dir),
                                      parse_profile_json(spark, tables_dir), store(spark, tables_dir))


def trace_published_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each accepted response the first message that carried its record, and how long that took."""
    digest = reconcile.record_digest().alias("digest")
    times = read_table(spark, tables_dir, "api_responses").select("request_id", "requested_at").distinct()
    records = responses_to_profile_table(spark, tables_dir).select("request_id", digest).join(times, "request_id")
    messages = with_profile(read_table(spark, tables_dir, "topic_messages", True)
                            .select(*MESSAGE_POSITION, "timestamp", "value"))
    return reconcile.first_messages(records, messages.select(digest, *MESSAGE_POSITION, "timestamp"),
                                    stager(spark, "trace_published_records"))


def restore_lost_columns(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The landed table with lost zip and picture values refilled from the topic, as a new version
    of the table at ``root``."""
    root = root or os.path.join(new_run_dir(spark, "restore_lost_columns"), "profiles")
    parsed = parsed_messages(spark, tables_dir, distinct=False)
    replace_table(reconcile.restore_lost_columns(store(spark, tables_dir), parsed), root)
    return read_current(spark, root)


def clean_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed table with uniform text, valid values, country codes and no repeats."""
    return reconcile.clean_profiles(store(spark, tables_dir), countries(spark, tables_dir))


def resolve_person_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person behind each username, by shared email addresses and phone numbers."""
    return reconcile.resolve_person_identities(store(spark, tables_dir))


def countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "country_codes")


def enrich_with_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with ISO code, continent and calling code."""
    return P.enrich_with_country(store(spark, tables_dir), countries(spark, tables_dir))


def unknown_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nation spellings the lookup cannot resolve."""
    return P.unknown_countries(store(spark, tables_dir), countries(spark, tables_dir))


def profile_field_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per check: rows, nulls and failures of format and range rules."""
    return P.profile_field_checks(store(spark, tables_dir))


def pseudonymize_contact_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with email and phone replaced by their MD5 values."""
    return P.pseudonymize_contact_fields(store(spark, tables_dir))


def postcode_hash_group_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and users per hashed postcode."""
    return P.postcode_hash_group_sizes(store(spark, tables_dir))


def column_null_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per column."""
    return P.column_null_rates(store(spark, tables_dir))


def username_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usernames landed with several email addresses."""
    return P.username_conflicts(store(spark, tables_dir))


def nation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: rows, users, mean age."""
    return P.nation_summary(store(spark, tables_dir))


def nation_gender_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts by country and gender with subtotals and a total."""
    return P.nation_gender_rollup(store(spark, tables_dir))


def registration_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and users per registration month."""
    return P.registration_cohorts(store(spark, tables_dir))


def email_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and addresses per email domain."""
    return P.email_domain_counts(store(spark, tables_dir))


def geo_grid_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and users per one-degree cell."""
    return P.geo_grid_density(store(spark, tables_dir))


def top_cities_per_nation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three largest cities per country, ties kept."""
    return P.top_cities_per_nation(store(spark, tables_dir))


def age_quantiles_by_nation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate age quartiles per country."""
    return P.age_quantiles_by_nation(store(spark, tables_dir))


def encode_profile_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row as a JSON message with all 14 keys."""
    return encode(store(spark, tables_dir))


# Reference SQL (DuckDB, tables as views under their names) for jobs SQL can state exactly.
# Nation keys use trim, which removes spaces only; that is the padding the table carries.

COLUMN_NULL_RATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) AS null_fraction FROM profile_store"
    for c in ["full_name", "gender", "age", "address", "city", "email", "phone", "nation",
              "username", "registered_date", "zip", "latitude", "longitude", "picture"])

POSTCODE_HASH_GROUP_SIZES_SQL = """
SELECT zip, count(*) AS rows, count(DISTINCT username) AS users
FROM profile_store WHERE zip IS NOT NULL GROUP BY zip
"""

USERNAME_CONFLICTS_SQL = """
SELECT username, count(DISTINCT lower(trim(email))) AS emails, count(*) AS rows
FROM profile_store WHERE username IS NOT NULL GROUP BY username
HAVING count(DISTINCT lower(trim(email))) >= 2
"""

NATION_SUMMARY_SQL = """
SELECT lower(trim(nation)) AS nation_key, count(*) AS rows, count(DISTINCT username) AS users,
       avg(CASE WHEN regexp_full_match(age, '[0-9]+') THEN CAST(age AS DOUBLE) END) AS avg_age
FROM profile_store GROUP BY 1
"""

NATION_GENDER_ROLLUP_SQL = """
SELECT CASE GROUPING(nation_key, gender) WHEN 0 THEN 'nation_gender' WHEN 1 THEN 'nation' ELSE 'all' END
         AS level, nation_key, gender, count(*) AS rows
FROM (SELECT lower(trim(nation)) AS nation_key, gender FROM profile_store)
GROUP BY ROLLUP (nation_key, gender)
"""

REGISTRATION_COHORTS_SQL = """
SELECT strftime(make_timestamp(epoch_us(registered_date)), '%Y-%m') AS cohort, count(*) AS rows,
       count(DISTINCT username) AS users
FROM profile_store WHERE registered_date IS NOT NULL GROUP BY 1
"""

EMAIL_DOMAIN_COUNTS_SQL = """
WITH e AS (SELECT lower(trim(email)) AS email FROM profile_store WHERE email IS NOT NULL),
d AS (SELECT email, regexp_extract(email, '@([^@]*)$', 1) AS domain FROM e WHERE contains(email, '@'))
SELECT domain, count(*) AS rows, count(DISTINCT email) AS emails FROM d WHERE domain <> '' GROUP BY domain
"""

GEO_GRID_DENSITY_SQL = """
SELECT CAST(floor(latitude) AS INTEGER) AS lat_cell, CAST(floor(longitude) AS INTEGER) AS lon_cell,
       count(*) AS rows, count(DISTINCT username) AS users
FROM profile_store
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
GROUP BY 1, 2
"""

TOP_CITIES_PER_NATION_SQL = """
WITH c AS (SELECT lower(trim(nation)) AS nation_key, city, count(*) AS rows FROM profile_store
           WHERE nation IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY nation_key ORDER BY rows DESC) AS INTEGER) AS rank FROM c)
SELECT nation_key, city, rows, rank FROM r WHERE rank <= 3
"""

UNKNOWN_COUNTRIES_SQL = """
SELECT nation, count(*) AS rows, count(DISTINCT username) AS users FROM profile_store
WHERE nation IS NOT NULL AND lower(trim(nation)) NOT IN (SELECT lower(trim(country)) FROM country_codes)
GROUP BY nation
"""

ENRICH_WITH_COUNTRY_SQL = """
SELECT p.*, c.iso2, c.continent, c.calling_code
FROM profile_store p LEFT JOIN country_codes c ON lower(trim(p.nation)) = lower(trim(c.country))
"""

PSEUDONYMIZE_CONTACT_FIELDS_SQL = """
SELECT full_name, gender, age, address, city,
       CAST(CAST('0x' || md5(email) AS UHUGEINT) AS VARCHAR) AS email,
       CAST(CAST('0x' || md5(phone) AS UHUGEINT) AS VARCHAR) AS phone,
       nation, username, registered_date, zip, latitude, longitude, picture
FROM profile_store
"""

PROFILE_FIELD_CHECKS_SQL = """
SELECT 'age' AS check_name, count(*) AS rows, count(*) FILTER (WHERE age IS NULL) AS nulls,
       count(*) FILTER (WHERE age IS NOT NULL AND NOT (regexp_full_match(age, '[0-9]+')
                        AND TRY_CAST(age AS HUGEINT) <= 130)) AS failed FROM profile_store
UNION ALL
SELECT 'email', count(*), count(*) FILTER (WHERE email IS NULL),
       count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[^\\s@]+@[^\\s@]*\\.[^\\s@]*'))
FROM profile_store
UNION ALL
SELECT 'latitude', count(*), count(*) FILTER (WHERE latitude IS NULL),
       count(*) FILTER (WHERE latitude IS NOT NULL AND NOT (latitude BETWEEN -90 AND 90 AND NOT isnan(latitude)))
FROM profile_store
UNION ALL
SELECT 'longitude', count(*), count(*) FILTER (WHERE longitude IS NULL),
       count(*) FILTER (WHERE longitude IS NOT NULL
                        AND NOT (longitude BETWEEN -180 AND 180 AND NOT isnan(longitude)))
FROM profile_store
UNION ALL
SELECT 'zip', count(*), count(*) FILTER (WHERE zip IS NULL),
       count(*) FILTER (WHERE zip IS NOT NULL AND NOT regexp_full_match(zip, '[0-9]{1,39}'))
FROM profile_store
"""
