"""Credit-default study: applicant records and repayment history to a labelled feature table.

The label is a majority vote over an account's monthly statuses: a month is
bad unless its status is exactly ``X`` (no loan), ``0`` (1–29 days late) or
``C`` (paid off).  An applicant is labelled 1 when bad months are strictly
more than half, so a tie counts as good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwise.functions.numeric import days_to_years
from tabwise.operators import distribution, profile, relationships, sampling
from tabwise.operators.encoding import dummies, dummy, recode
from tabwise.operators.latest import latest_by
from tabwise.sources.tables import LOAN_APPLICANTS, read_table

# Statuses that count as a good month.
GOOD_STATUSES = ("X", "0", "C")

# Family statuses that mean the applicant lives with a partner.
PARTNER_STATUSES = ("Married", "Civil marriage")

# Occupation groups.
SKILLED_JOBS = ("Accountants", "Core staff", "High skill tech staff", "HR staff", "IT staff", "Managers",
                "Medicine staff", "Realty agents", "Sales staff", "Secretaries")
UNSKILLED_JOBS = ("Cleaning staff", "Cooking staff", "Drivers", "Laborers", "Low-skill Laborers",
                  "Private service staff", "Security staff", "Waiters/barmen staff")

# Dummy groups of the feature table: output suffix -> raw values.
GENDER_LEVELS = {"f": ("F",), "m": ("M",)}
INCOME_TYPE_LEVELS = {
    "working": ("Working", "Commercial associate", "State servant"),
    "pensioner": ("Pensioner",),
    "student": ("Student",),
}
EDUCATION_LEVELS = {
    "secondary": ("Secondary / secondary special", "Lower secondary"),
    "tertiary": ("Incomplete higher", "Higher education", "Academic degree"),
}
MARITAL_LEVELS = {
    "married": ("Married", "Civil marriage"),
    "single": ("Separated", "Widow", "Single / not married"),
}
RENTAL_LEVELS = {
    "apartment": ("House / apartment", "Co-op apartment", "Municipal apartment", "Office apartment",
                  "Rented apartment"),
    "with_parents": ("With parents",),
}
JOB_LEVELS = {"skilled": SKILLED_JOBS, "unskilled": UNSKILLED_JOBS, "unknown": (None,)}

NUMERIC_APPLICANT_COLUMNS = ("cnt_children", "amt_income_total", "days_birth", "days_employed",
                             "flag_mobil", "flag_work_phone", "flag_phone", "flag_email", "cnt_fam_members")

FEATURE_COLUMNS = (
    "car", "realty", "income", "mobile_phone", "work_phone", "other_phone", "email", "family_size",
    "household", "age", "experience", "gender_f", "gender_m", "income_type_working",
    "income_type_pensioner", "income_type_student", "education_secondary", "education_tertiary",
    "marital_married", "marital_single", "rental_apartment", "rental_with_parents", "job_skilled",
    "job_unskilled", "job_unknown",
)
INDICATOR_COLUMNS = ("car", "realty", "mobile_phone", "work_phone", "other_phone", "email", "target",
                     *FEATURE_COLUMNS[11:])
# Columns left out of model inputs: family size repeats household, students are too rare,
# and every applicant has a mobile phone.
MODEL_EXCLUDED = ("family_size", "income_type_student", "mobile_phone")
MODEL_INPUTS = tuple(c for c in FEATURE_COLUMNS if c not in MODEL_EXCLUDED)
SCALED_INPUTS = ("household", "income", "age", "experience")


def bad_month(status):
    """1 unless the status is exactly one of the good codes (null is bad)."""
    return F.when(status.isin(*GOOD_STATUSES), 0).otherwise(1)


def majority_label(history: DataFrame) -> DataFrame:
    """Per id: months, bad months and the majority-vote target (a tie gives 0)."""
    return (history.groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_months"), F.sum(bad_month(F.col("status"))).alias("n_bad"))
            .select("id", F.col("n_months").cast("bigint"), F.col("n_bad").cast("bigint"),
                    F.when(2 * F.col("n_bad") > F.col("n_months"), 1).otherwise(0).cast("int").alias("target")))


def latest_applications(applicants: DataFrame) -> DataFrame:
    """The row with the greatest row_num per applicant id, all columns unchanged."""
    return latest_by(applicants, ["id"], ["row_num"]).select(*applicants.columns)


def encode_applicants(apps: DataFrame) -> DataFrame:
    """Derived, recoded and dummy columns of current applications (no label)."""
    partner = F.col("name_family_status").isin(*PARTNER_STATUSES)
    experience = F.when(F.col("days_employed") > 0, F.lit(0).cast("bigint")).otherwise(
        days_to_years(F.col("days_employed")))
    return apps.select(
        "id",
        recode(F.col("flag_own_car"), {"Y": 1, "N": 0}).cast("int").alias("car"),
        recode(F.col("flag_own_realty"), {"Y": 1, "N": 0}).cast("int").alias("realty"),
        F.col("amt_income_total").alias("income"),
        F.col("flag_mobil").alias("mobile_phone"),
        F.col("flag_work_phone").alias("work_phone"),
        F.col("flag_phone").alias("other_phone"),
        F.col("flag_email").alias("email"),
        F.col("cnt_fam_members").cast("bigint").alias("family_size"),
        (F.col("cnt_children") + F.when(partner, 2).otherwise(1)).cast("int").alias("household"),
        days_to_years(F.col("days_birth")).cast("bigint").alias("age"),
        experience.cast("bigint").alias("experience"),
        *dummies(F.col("code_gender"), "gender", GENDER_LEVELS),
        *dummies(F.col("name_income_type"), "income_type", INCOME_TYPE_LEVELS),
        *dummies(F.col("name_education_type"), "education", EDUCATION_LEVELS),
        *dummies(F.col("name_family_status"), "marital", MARITAL_LEVELS),
        *dummies(F.col("name_housing_type"), "rental", RENTAL_LEVELS),
        *dummies(F.col("occupation_type"), "job", JOB_LEVELS),
    )


def build_feature_table(applicants: DataFrame, history: DataFrame) -> DataFrame:
    """Model-ready credit table: ids present in both inputs, features and target.

    Both sides are reduced to one row per id before the join, so the join is
    between two tables already hash-partitioned on id and adds no shuffle.
    """
    feats = encode_applicants(latest_applications(applicants))
    label = majority_label(history).select("id", "target")
    return feats.join(label, "id", "inner").select("id", *FEATURE_COLUMNS, "target")


def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "loan_applicants"), read_table(spark, base, "credit_history")


def credit_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """Labelled credit feature table (one row per id with history and application)."""
    return build_feature_table(*_inputs(spark, base))


def history_majority_label(spark: SparkSession, base: str) -> DataFrame:
    """Majority-vote default label for every account in the status history."""
    return majority_label(read_table(spark, base, "credit_history"))


OVERDUE_STATUSES = ("1", "2", "3", "4", "5")

VINTAGE_CURVES_SQL = """
WITH accounts AS (
    SELECT id, min(months_balance) AS opened, max(months_balance) AS latest,
           min(months_balance) FILTER (status IN ('1', '2', '3', '4', '5')) AS overdue
    FROM credit_history GROUP BY id),
months AS (SELECT opened, unnest(range(0, max(latest - opened) + 1)) AS m FROM accounts GROUP BY opened)
SELECT CAST(opened AS INTEGER) AS opened_month, CAST(m AS INTEGER) AS months_since_opening, count(*) AS n_accounts,
       count(*) FILTER (overdue - opened <= m) AS n_overdue, count(*) FILTER (overdue - opened <= m) / count(*) AS overdue_share
FROM months JOIN accounts USING (opened) GROUP BY ALL
"""


def vintage_curves(history: DataFrame) -> DataFrame:
    """Share of the accounts opened in each month that have ever been overdue, by months since opening."""
    accounts = history.groupBy("id").agg(
        F.min("months_balance").alias("opened_month"), F.max("months_balance").alias("latest"),
        F.min(F.when(F.col("status").isin(*OVERDUE_STATUSES), F.col("months_balance"))).alias("overdue"))
    vintages = accounts.groupBy("opened_month").agg(F.count("*").alias("n_accounts"), F.max(F.col("latest") - F.col("opened_month")).alias("span"))
    months = vintages.select("opened_month", "n_accounts", F.explode(F.sequence(F.lit(0), "span")).alias("months_since_opening"))
    first = (accounts.where("overdue is not null").groupBy("opened_month", (F.col("overdue") - F.col("opened_month")).alias("months_since_opening"))
             .agg(F.count("*").alias("n")))
    so_far = Window.partitionBy("opened_month").orderBy("months_since_opening").rowsBetween(Window.unboundedPreceding, 0)
    return (months.join(first, ["opened_month", "months_since_opening"], "left")
            .withColumn("n_overdue", F.coalesce(F.sum("n").over(so_far), F.lit(0)))
            .select("opened_month", "months_since_opening", "n_accounts", "n_overdue", (F.col("n_overdue") / F.col("n_accounts")).alias("overdue_share")))


def credit_vintage_curves(spark: SparkSession, base: str) -> DataFrame:
    """Overdue curves of all accounts in the repayment history, by opening month."""
    return vintage_curves(read_table(spark, base, "credit_history"))


def bad_history_by_income_type(spark: SparkSession, base: str) -> DataFrame:
    """Applicants per income type and how many have a mostly bad history."""
    apps, hist = _inputs(spark, base)
    current = latest_by(apps, ["id"], ["row_num"], ["name_income_type", "row_num"])
    labelled = current.join(majority_label(hist), "id")
    return (labelled.groupBy("name_income_type")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_applicants"),
                 F.sum("target").cast("bigint").alias("n_positive")))


def applicant_latest_record(spark: SparkSession, base: str) -> DataFrame:
    """One current application row per applicant id."""
    return latest_applications(read_table(spark, base, "loan_applicants"))


def applicant_table_info(spark: SparkSession, base: str) -> DataFrame:
    """Column types and non-null counts of the application extract."""
    return profile.table_info(read_table(spark, base, "loan_applicants"))


def applicant_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Missing values per column of the application extract."""
    return profile.null_profile(read_table(spark, base, "loan_applicants"))


def applicant_distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct values per column of the application extract, null counted as a value."""
    return profile.distinct_counts(read_table(spark, base, "loan_applicants"))


def applicant_describe(spark: SparkSession, base: str) -> DataFrame:
    """Summary statistics of the numeric application columns."""
    return distribution.describe(read_table(spark, base, "loan_applicants"), NUMERIC_APPLICANT_COLUMNS)


def occupation_counts(spark: SparkSession, base: str) -> DataFrame:
    """Current applicants per occupation, a missing occupation shown as Unknown."""
    current = latest_by(read_table(spark, base, "loan_applicants"), ["id"], ["row_num"],
                        ["occupation_type", "row_num"])
    return (current.select(F.coalesce(F.col("occupation_type"), F.lit("Unknown")).alias("occupation"))
            .groupBy("occupation").agg(F.count(F.lit(1)).cast("bigint").alias("n")))


def share_of_values(df: DataFrame, columns, values=(0, 1)) -> DataFrame:
    """Share of rows equal to each of ``values`` for every column (all pairs returned)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        for j, v in enumerate(values):
            aggs.append(F.count_if(F.col(c) == F.lit(v)).alias(f"_c{i}_{j}"))
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.lit(v).cast("int").alias("value"),
                        F.try_divide(F.col(f"_c{i}_{j}").cast("double"), F.col("_rows")).alias("share"))
               for i, c in enumerate(columns) for j, v in enumerate(values)]
    return one.select(F.inline(F.array(*structs)))


def applicant_indicator_shares(spark: SparkSession, base: str) -> DataFrame:
    """Share of zeros and ones of every indicator and dummy of the credit feature table."""
    return share_of_values(credit_feature_table(spark, base), INDICATOR_COLUMNS)


HISTOGRAM_COLUMNS = ("cnt_children", "amt_income_total", "days_birth", "days_employed", "cnt_fam_members")


def applicant_histograms(spark: SparkSession, base: str) -> DataFrame:
    """Ten-bin histograms of the numeric fields of current applications."""
    current = latest_applications(read_table(spark, base, "loan_applicants"))
    return distribution.histogram(current, HISTOGRAM_COLUMNS, bins=10)


BOX_COLUMNS = ("income", "age", "experience", "household", "family_size")


def applicant_box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts per default class."""
    return distribution.box_stats(credit_feature_table(spark, base), BOX_COLUMNS, by="target")


def applicant_income_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Current applicants with income beyond the box-plot whiskers."""
    current = latest_applications(read_table(spark, base, "loan_applicants"))
    return distribution.iqr_outliers(current, "amt_income_total", ["id", "amt_income_total"])


def applicant_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlations of every pair of credit feature-table columns, label included."""
    table = credit_feature_table(spark, base)
    return relationships.corr_pairs(table, [*FEATURE_COLUMNS, "target"])


def class_balance(df: DataFrame, label: str, percent_name: str = "percent") -> DataFrame:
    """Count and percentage of each label value (null included as its own row)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    # One row per label value: a window over the whole grouped table is small.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(label, F.col("n").cast("bigint"), (F.col("n") * 100.0 / total).alias(percent_name))


def credit_class_balance(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of each default label."""
    return class_balance(credit_feature_table(spark, base).select("id", "target"), "target")


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Balancing weight n / (g · n_c) per class."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_class"))
    everything = Window.partitionBy()
    n, g = F.sum("n_class").over(everything), F.count(F.lit(1)).over(everything)
    return counts.select(label, F.col("n_class").cast("bigint"), (n / (g * F.col("n_class"))).alias("weight"))


def credit_class_weights(spark: SparkSession, base: str) -> DataFrame:
    """Balancing weight per default class."""
    return class_weights(credit_feature_table(spark, base).select("id", "target"), "target")


def credit_class_density(spark: SparkSession, base: str) -> DataFrame:
    """Gaussian kernel density of age, income and experience per default class."""
    return distribution.kernel_density(credit_feature_table(spark, base), ["age", "income", "experience"],
                                       by="target", points=50)


# ---------------------------------------------------------------- SQL statements of query results
# Plain SQL statements of what some queries return, over views named like the
# input tables.  Tests run them on an independent engine and compare.

CURRENT_APPLICATIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY row_num DESC) AS rn FROM loan_applicants
) WHERE rn = 1
"""

MAJORITY_LABEL_SQL = """
SELECT id, count(*)::BIGINT AS n_months,
       sum(CASE WHEN status IN ('X', '0', 'C') THEN 0 ELSE 1 END)::BIGINT AS n_bad,
       (CASE WHEN 2 * sum(CASE WHEN status IN ('X', '0', 'C') THEN 0 ELSE 1 END) > count(*)
             THEN 1 ELSE 0 END)::INT AS target
FROM credit_history GROUP BY id
"""

BAD_HISTORY_BY_INCOME_TYPE_SQL = f"""
WITH cur AS ({CURRENT_APPLICATIONS_SQL}), lab AS ({MAJORITY_LABEL_SQL})
SELECT name_income_type, count(*)::BIGINT AS n_applicants, sum(target)::BIGINT AS n_positive
FROM cur JOIN lab USING (id) GROUP BY name_income_type
"""

CREDIT_FEATURE_TABLE_SQL = f"""
WITH cur AS ({CURRENT_APPLICATIONS_SQL}), lab AS ({MAJORITY_LABEL_SQL})
SELECT id,
  (CASE flag_own_car WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END)::INT AS car,
  (CASE flag_own_realty WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END)::INT AS realty,
  amt_income_total AS income, flag_mobil AS mobile_phone, flag_work_phone AS work_phone,
  flag_phone AS other_phone, flag_email AS email,
  trunc(cnt_fam_members)::BIGINT AS family_size,
  (cnt_children + CASE WHEN name_family_status IN ('Married', 'Civil marriage') THEN 2 ELSE 1 END)::INT AS household,
  ceil(days_birth / -365.25)::BIGINT AS age,
  (CASE WHEN days_employed > 0 THEN 0 ELSE ceil(days_employed / -365.25) END)::BIGINT AS experience,
  (CASE WHEN code_gender = 'F' THEN 1 ELSE 0 END)::INT AS gender_f,
  (CASE WHEN code_gender = 'M' THEN 1 ELSE 0 END)::INT AS gender_m,
  (CASE WHEN name_income_type IN ('Working', 'Commercial associate', 'State servant') THEN 1 ELSE 0 END)::INT
    AS income_type_working,
  (CASE WHEN name_income_type = 'Pensioner' THEN 1 ELSE 0 END)::INT AS income_type_pensioner,
  (CASE WHEN name_income_type = 'Student' THEN 1 ELSE 0 END)::INT AS income_type_student,
  (CASE WHEN name_education_type IN ('Secondary / secondary special', 'Lower secondary') THEN 1 ELSE 0 END)::INT
    AS education_secondary,
  (CASE WHEN name_education_type IN ('Incomplete higher', 'Higher education', 'Academic degree')
        THEN 1 ELSE 0 END)::INT AS education_tertiary,
  (CASE WHEN name_family_status IN ('Married', 'Civil marriage') THEN 1 ELSE 0 END)::INT AS marital_married,
  (CASE WHEN name_family_status IN ('Separated', 'Widow', 'Single / not married') THEN 1 ELSE 0 END)::INT
    AS marital_single,
  (CASE WHEN name_housing_type IN ('House / apartment', 'Co-op apartment', 'Municipal apartment',
                                   'Office apartment', 'Rented apartment') THEN 1 ELSE 0 END)::INT
    AS rental_apartment,
  (CASE WHEN name_housing_type = 'With parents' THEN 1 ELSE 0 END)::INT AS rental_with_parents,
  (CASE WHEN occupation_type IN ('Accountants', 'Core staff', 'High skill tech staff', 'HR staff', 'IT staff',
                                 'Managers', 'Medicine staff', 'Realty agents', 'Sales staff', 'Secretaries')
        THEN 1 ELSE 0 END)::INT AS job_skilled,
  (CASE WHEN occupation_type IN ('Cleaning staff', 'Cooking staff', 'Drivers', 'Laborers', 'Low-skill Laborers',
                                 'Private service staff', 'Security staff', 'Waiters/barmen staff')
        THEN 1 ELSE 0 END)::INT AS job_unskilled,
  (CASE WHEN occupation_type IS NULL THEN 1 ELSE 0 END)::INT AS job_unknown,
  target
FROM cur JOIN lab USING (id)
"""

OCCUPATION_COUNTS_SQL = f"""
SELECT coalesce(occupation_type, 'Unknown') AS occupation, count(*)::BIGINT AS n
FROM ({CURRENT_APPLICATIONS_SQL}) GROUP BY 1
"""

CREDIT_CLASS_BALANCE_SQL = f"""
SELECT target, count(*)::BIGINT AS n, count(*) * 100.0 / sum(count(*)) OVER () AS percent
FROM ({CREDIT_FEATURE_TABLE_SQL}) GROUP BY target
"""

CREDIT_CLASS_WEIGHTS_SQL = f"""
SELECT target, count(*)::BIGINT AS n_class,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM ({CREDIT_FEATURE_TABLE_SQL}) GROUP BY target
"""

APPLICANT_INCOME_OUTLIERS_SQL = f"""
WITH cur AS ({CURRENT_APPLICATIONS_SQL}),
q AS (SELECT quantile_cont(amt_income_total, 0.25) AS q1, quantile_cont(amt_income_total, 0.75) AS q3 FROM cur)
SELECT id, amt_income_total,
       CASE WHEN amt_income_total < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side
FROM cur, q
WHERE amt_income_total < q1 - 1.5 * (q3 - q1) OR amt_income_total > q3 + 1.5 * (q3 - q1)
"""


# ---------------------------------------------------------------- sampling of labelled ids

def labelled_ids(spark: SparkSession, base: str) -> DataFrame:
    """(id, target) of the credit feature table."""
    return credit_feature_table(spark, base).select("id", "target")


def credit_undersample(spark: SparkSession, base: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """All class-1 ids plus exactly min(n, count) class-0 ids chosen by seeded hash order."""
    return sampling.undersample(labelled_ids(spark, base), "target", 0, n, ["id"], seed).select("id", "target")


def credit_stratified_split(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Labelled ids split 80/20 with class proportions kept."""
    return sampling.stratified_split(labelled_ids(spark, base), "target", ["id"], 0.2, seed).select(
        "id", "target", "split")


def credit_folds(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Labelled ids in five stratified folds."""
    return sampling.assign_folds(labelled_ids(spark, base), ["id"], 5, "target", seed).select("id", "target", "fold")


def null_profile_sql(table: str, columns) -> str:
    parts = [f"SELECT '{c}' AS column, count(*) FILTER (WHERE \"{c}\" IS NULL)::BIGINT AS n_missing, "
             f"round_even(count(*) FILTER (WHERE \"{c}\" IS NULL) * 100.0 / count(*) * 100, 0) / 100 "
             f"AS percent_missing FROM {table}" for c in columns]
    return "\nUNION ALL\n".join(parts)


def describe_sql(source: str, columns) -> str:
    parts = [f"SELECT '{c}' AS column, count(\"{c}\")::BIGINT AS n, avg(\"{c}\")::DOUBLE AS mean, "
             f"stddev_samp(\"{c}\")::DOUBLE AS std, min(\"{c}\")::DOUBLE AS min, "
             f"quantile_cont(\"{c}\", 0.25)::DOUBLE AS q25, quantile_cont(\"{c}\", 0.5)::DOUBLE AS q50, "
             f"quantile_cont(\"{c}\", 0.75)::DOUBLE AS q75, max(\"{c}\")::DOUBLE AS max FROM {source}"
             for c in columns]
    return "\nUNION ALL\n".join(parts)


APPLICANT_NULL_PROFILE_SQL = null_profile_sql("loan_applicants", [f.name for f in LOAN_APPLICANTS.fields])
APPLICANT_DESCRIBE_SQL = describe_sql("loan_applicants", NUMERIC_APPLICANT_COLUMNS)
