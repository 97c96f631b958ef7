"""Analytics over the landed profile table (14 columns, append-only, no key).

Grouped counts use partial aggregation, so a hot value (a monitoring account, a
common country) is combined map-side before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import digits_only, md5_decimal, normalize_key, utc_month
from tidewater.schemas import PROFILE_FIELDS


def with_nation_key(profiles: DataFrame, out: str = "nation_key") -> DataFrame:
    return profiles.withColumn(out, normalize_key("nation"))


def country_lookup(countries: DataFrame) -> DataFrame:
    """The country table keyed like profile nations. Keys are unique in a clean lookup;
    if two spellings collapse to one key the first by name is kept, so the join never
    repeats a profile row."""
    keyed = countries.select(normalize_key("country").alias("_nation_key"),
                             "country", "iso2", "continent", "calling_code")
    return (keyed.groupBy("_nation_key")
            .agg(F.min(F.struct("country", "iso2", "continent", "calling_code")).alias("_c"))
            .select("_nation_key", "_c.iso2", "_c.continent", "_c.calling_code"))


def enrich_with_country(profiles: DataFrame, countries: DataFrame) -> DataFrame:
    """Every profile row plus iso2, continent and calling_code of its country.

    The lookup is a reference table with one row per country spelling. Spark broadcasts it
    where its size allows, and then the profiles are not shuffled.
    """
    lookup = country_lookup(countries)
    keyed = with_nation_key(profiles, "_nation_key")
    return keyed.join(lookup, "_nation_key", "left").select(*PROFILE_FIELDS, "iso2", "continent", "calling_code")


def unknown_countries(profiles: DataFrame, countries: DataFrame) -> DataFrame:
    """Nation spellings, exactly as stored, that the country lookup cannot resolve."""
    lookup = country_lookup(countries).select("_nation_key")
    keyed = with_nation_key(profiles.filter(F.col("nation").isNotNull()), "_nation_key")
    return (keyed.join(lookup, "_nation_key", "left_anti")
            .groupBy("nation")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("username").alias("users")))


# No white space, exactly one @, non-empty text before it, and a non-empty text after it
# that holds a dot.
EMAIL_RULE = r"(?U)^[^\s@]+@[^\s@]*\.[^\s@]*\z"


def field_rules() -> dict:
    """Per checked column, the condition that a valid non-null value meets."""
    age_value = digits_only("age")
    return {
        "age": age_value.isNotNull() & (age_value <= 130),
        "email": F.col("email").rlike(EMAIL_RULE),
        "latitude": (F.col("latitude") >= -90) & (F.col("latitude") <= 90) & ~F.isnan("latitude"),
        "longitude": (F.col("longitude") >= -180) & (F.col("longitude") <= 180) & ~F.isnan("longitude"),
        "zip": F.col("zip").rlike(r"^[0-9]{1,39}\z"),
    }


def breaks_rule(column: str, rule) -> Column:
    return F.col(column).isNotNull() & ~F.coalesce(rule, F.lit(False))


def profile_quality_trend(landed: DataFrame) -> DataFrame:
    """Per ``ingest_date`` and profile column: rows, nulls and values that break the column's rule
    (NULL for columns without one), with their shares."""
    rules = field_rules()
    counts = [F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("nulls"),
                       (F.count_if(breaks_rule(c, rules[c])) if c in rules else F.lit(None).cast("long")).alias("failed"))
              for c in PROFILE_FIELDS]
    daily = landed.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("rows"), F.array(*counts).alias("_c"))
    return (daily.select("ingest_date", "rows", F.inline("_c"))
            .select("ingest_date", "column_name", "rows", "nulls", (F.col("nulls") / F.col("rows")).alias("null_fraction"),
                    "failed", (F.col("failed") / F.col("rows")).alias("failed_fraction")))


def profile_field_checks(profiles: DataFrame) -> DataFrame:
    """Per check: rows, nulls and non-null values breaking the rule, in one pass."""
    checks = field_rules()
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, ok in checks.items():
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"{name}__nulls"))
        aggs.append(F.count_if(breaks_rule(name, ok)).alias(f"{name}__failed"))
    wide = profiles.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__nulls`, `{n}__failed`" for n in checks)
    return wide.selectExpr(f"stack({len(checks)}, {stack}) as (check_name, nulls, failed)", "rows") \
        .select("check_name", "rows", "nulls", "failed")


def pseudonymize_contact_fields(profiles: DataFrame, fields=("email", "phone")) -> DataFrame:
    """Replaces contact fields by their decimal MD5 value; other columns unchanged."""
    return profiles.select(*[md5_decimal(c).alias(c) if c in fields else F.col(c) for c in profiles.columns])


def postcode_hash_group_sizes(profiles: DataFrame) -> DataFrame:
    """How many rows and distinct users share each hashed postcode."""
    return (profiles.filter(F.col("zip").isNotNull()).groupBy("zip")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("username").alias("users")))


def column_null_rates(profiles: DataFrame) -> DataFrame:
    """Nulls per column, all columns counted in one pass over the table."""
    cols = profiles.columns
    wide = profiles.agg(F.count(F.lit(1)).alias("rows"),
                        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
    return (wide.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, nulls)", "rows")
            .select("column_name", "rows", "nulls",
                    F.when(F.col("rows") > 0, F.col("nulls") / F.col("rows")).alias("null_fraction")))


def username_conflicts(profiles: DataFrame) -> DataFrame:
    """Usernames landed with two or more distinct (trimmed, lower-cased) emails."""
    return (profiles.filter(F.col("username").isNotNull())
            .groupBy("username")
            .agg(F.count_distinct(normalize_key("email")).alias("emails"), F.count(F.lit(1)).alias("rows"))
            .filter(F.col("emails") >= 2))


def nation_summary(profiles: DataFrame) -> DataFrame:
    """Per nation key: rows, distinct users and mean age of all-digit ages."""
    return (with_nation_key(profiles).groupBy("nation_key")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("username").alias("users"),
                 F.avg(digits_only("age")).alias("avg_age")))


def nation_gender_rollup(profiles: DataFrame) -> DataFrame:
    """Row counts per (nation key, gender), per nation key and overall."""
    levels = {0: "nation_gender", 1: "nation", 3: "all"}
    level = F.when(F.col("_g") == 0, levels[0]).when(F.col("_g") == 1, levels[1]).otherwise(levels[3])
    return (with_nation_key(profiles).rollup("nation_key", "gender")
            .agg(F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("_g"))
            .select(level.alias("level"), "nation_key", "gender", "rows"))


def registration_cohorts(profiles: DataFrame) -> DataFrame:
    """Rows and distinct users per UTC month of registration."""
    return (profiles.filter(F.col("registered_date").isNotNull())
            .groupBy(utc_month("registered_date").alias("cohort"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("username").alias("users")))


def email_domain_counts(profiles: DataFrame) -> DataFrame:
    """Rows and distinct normalised addresses per email domain (text after the last @)."""
    email = normalize_key("email")
    domain = F.substring_index(email, "@", -1)
    return (profiles.select(email.alias("email"), domain.alias("domain"))
            .filter(F.col("email").contains("@") & (F.length("domain") > 0))
            .groupBy("domain")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("email").alias("emails")))


def geo_grid_density(profiles: DataFrame) -> DataFrame:
    """Rows and distinct users per one-degree cell of the stored coordinates."""
    ok = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() \
        & ~F.isnan("latitude") & ~F.isnan("longitude")
    return (profiles.filter(ok)
            .groupBy(F.floor("latitude").try_cast("int").alias("lat_cell"),
                     F.floor("longitude").try_cast("int").alias("lon_cell"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("username").alias("users")))


def top_cities_per_nation(profiles: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` cities by rows in each nation key, ties at the cut kept."""
    counts = (with_nation_key(profiles.filter(F.col("nation").isNotNull() & F.col("city").isNotNull()))
              .groupBy("nation_key", "city").agg(F.count(F.lit(1)).alias("rows")))
    w = Window.partitionBy("nation_key").orderBy(F.col("rows").desc())
    return counts.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= top)


def age_quantiles_by_nation(profiles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate age quartiles per nation key (rank error at most n / accuracy)."""
    age = digits_only("age")
    q = F.percentile_approx(F.col("_age"), [0.25, 0.5, 0.75], accuracy)
    return (with_nation_key(profiles).select("nation_key", age.alias("_age"))
            .filter(F.col("_age").isNotNull())
            .groupBy("nation_key")
            .agg(F.count(F.lit(1)).alias("ages"), q.alias("_q"))
            .select("nation_key", "ages", F.col("_q")[0].try_cast("int").alias("p25"),
                    F.col("_q")[1].try_cast("int").alias("p50"),
                    F.col("_q")[2].try_cast("int").alias("p75")))
