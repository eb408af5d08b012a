"""Bank campaign study: packed export lines to a de-duplicated, encoded contact table.

Whole-line duplicates are dropped on the unquoted record text before any cast
or recode, so two exports of one contact count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.operators import distribution, neighbors, relationships, scaling
from tabwise.operators.encoding import dummies, recode
from tabwise.plans.credit import class_balance, share_of_values
from tabwise.sources.campaign_lines import N_FIELDS, parse_contacts, record_text, split_fields, typed_columns
from tabwise.sources.tables import read_table

# Recodes of the campaign fields: dummy suffix -> raw values.
JOB_LEVELS = {
    "employed": ("admin.", "blue-collar", "housemaid", "services", "technician"),
    "self_employed": ("entrepreneur", "self-employed"),
    "unemployed": ("management", "retired", "student", "unemployed"),
    "unknown": ("unknown",),
}
MARITAL_LEVELS = {"married": ("married",), "not_married": ("divorced", "single"), "unknown": ("unknown",)}
EDUCATION_LEVELS = {
    "basic": ("basic.4y", "basic.6y", "basic.9y"),
    "secondary": ("high.school",),
    "tertiary": ("professional.course", "university.degree"),
    "uneducated": ("illiterate",),
    "unknown": ("unknown",),
}
YES_NO_UNKNOWN = {"no": ("no",), "unknown": ("unknown",), "yes": ("yes",)}
CONTACT_LEVELS = {"cellular": ("cellular",), "telephone": ("telephone",)}
PERIOD_LEVELS = {
    "jan_mar": ("jan", "feb", "mar"),
    "apr_jun": ("apr", "may", "jun"),
    "jul_sep": ("jul", "aug", "sep"),
    "oct_dec": ("oct", "nov", "dec"),
}
WEEKDAY_LEVELS = {"early_weekday": ("mon", "tue"), "mid_weekday": ("wed", "thu"), "last_weekday": ("fri",)}
POUTCOME_LEVELS = {"failure": ("failure",), "nonexistent": ("nonexistent",), "success": ("success",)}

NUMERIC_COLUMNS = ("age", "duration", "campaign", "pdays", "previous", "emp_var_rate", "cons_price_idx",
                   "cons_conf_idx", "euribor3m", "no_employed")
DUMMY_GROUPS = (
    ("job", "job", JOB_LEVELS), ("marital", "marital", MARITAL_LEVELS),
    ("education", "education", EDUCATION_LEVELS), ("default", "default", YES_NO_UNKNOWN),
    ("housing", "housing", YES_NO_UNKNOWN), ("loan", "loan", YES_NO_UNKNOWN),
    ("contact", "contact", CONTACT_LEVELS), ("month", "period", PERIOD_LEVELS),
    ("day_of_week", "weekdays", WEEKDAY_LEVELS), ("poutcome", "poutcome", POUTCOME_LEVELS),
)
DUMMY_COLUMNS = tuple(f"{prefix}_{lvl}" for _, prefix, levels in DUMMY_GROUPS for lvl in levels)
FEATURE_COLUMNS = NUMERIC_COLUMNS + DUMMY_COLUMNS
LABEL = "subscribed"


def distinct_records(lines: DataFrame) -> DataFrame:
    """Unquoted record text of every valid 21-field line, each distinct record once."""
    split = split_fields(lines).filter(F.col("_n_fields") == N_FIELDS)
    return split.select(record_text(F.col("_fields")).alias("record")).distinct()


def encode_records(records: DataFrame) -> DataFrame:
    """Numeric, label and dummy columns derived from the record text."""
    fields = F.split(F.col("record"), ";", -1)
    typed = records.select("record", *typed_columns(fields))
    out = [F.col("record")]
    out += [F.col(c).alias("no_employed" if c == "nr_employed" else c) for c in
            ("age", "duration", "campaign", "pdays", "previous", "emp_var_rate", "cons_price_idx",
             "cons_conf_idx", "euribor3m", "nr_employed")]
    out.append(recode(F.col("y"), {"yes": 1, "no": 0}).cast("int").alias(LABEL))
    for raw, prefix, levels in DUMMY_GROUPS:
        out += dummies(F.col(raw), prefix, levels)
    return typed.select(*out)


def build_feature_table(lines: DataFrame) -> DataFrame:
    """One encoded row per distinct valid contact record."""
    return encode_records(distinct_records(lines))


def campaign_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """De-duplicated, numeric, one-hot encoded campaign table with the subscription label."""
    return build_feature_table(read_table(spark, base, "bank_contacts"))


def bank_contacts_validated_load(spark: SparkSession, base: str) -> DataFrame:
    """Typed contact rows of every valid line (duplicates kept); malformed lines left out."""
    accepted, _ = parse_contacts(read_table(spark, base, "bank_contacts"))
    return accepted


def campaign_class_balance(spark: SparkSession, base: str) -> DataFrame:
    """Distinct contacts per subscription value with shares."""
    return class_balance(campaign_feature_table(spark, base).select(LABEL), LABEL)


def campaign_indicator_shares(spark: SparkSession, base: str) -> DataFrame:
    """Share of zeros and ones of every campaign dummy column."""
    return share_of_values(campaign_feature_table(spark, base), DUMMY_COLUMNS)


def campaign_histograms(spark: SparkSession, base: str) -> DataFrame:
    """Ten-bin histograms of the numeric campaign fields."""
    return distribution.histogram(campaign_feature_table(spark, base), NUMERIC_COLUMNS, bins=10)


def campaign_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlations among the numeric campaign fields and the label."""
    return relationships.corr_pairs(campaign_feature_table(spark, base), [*NUMERIC_COLUMNS, LABEL])


def campaign_describe(spark: SparkSession, base: str) -> DataFrame:
    """Summary statistics of the numeric campaign fields."""
    return distribution.describe(campaign_feature_table(spark, base), NUMERIC_COLUMNS)


def campaign_box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts per subscription class."""
    return distribution.box_stats(campaign_feature_table(spark, base), NUMERIC_COLUMNS, by=LABEL)


def campaign_anova_scores(spark: SparkSession, base: str) -> DataFrame:
    """ANOVA F of every campaign feature against subscription, ranked."""
    return relationships.anova_f_scores(campaign_feature_table(spark, base), FEATURE_COLUMNS, LABEL)


def campaign_k_best(spark: SparkSession, base: str, k: int = 15) -> DataFrame:
    """The k campaign features with the highest ANOVA F score, by name."""
    scores = campaign_anova_scores(spark, base)
    return scores.filter(F.col("rank") <= k).select("rank", "feature", "f_score")


# ---------------------------------------------------------------- SQL statements of query results
# Plain SQL statements of what some queries return, over views named like the
# input tables.  Tests run them on an independent engine and compare.

_NUM = "CASE WHEN regexp_full_match(trim(f[{i}], ' '), '[+-]?[0-9]+(\\.[0-9]+)?') THEN trim(f[{i}], ' ')::DOUBLE END"
_FIELDS_SQL = "(SELECT list_transform(string_split(line, ';'), lambda x: trim(x, '\"')) AS f, source_file FROM bank_contacts)"

VALIDATED_LOAD_SQL = f"""
SELECT {_NUM.format(i=1)} AS age, f[2] AS job, f[3] AS marital, f[4] AS education, f[5] AS "default",
       f[6] AS housing, f[7] AS loan, f[8] AS contact, f[9] AS month, f[10] AS day_of_week,
       {_NUM.format(i=11)} AS duration, {_NUM.format(i=12)} AS campaign, {_NUM.format(i=13)} AS pdays,
       {_NUM.format(i=14)} AS previous, f[15] AS poutcome, {_NUM.format(i=16)} AS emp_var_rate,
       {_NUM.format(i=17)} AS cons_price_idx, {_NUM.format(i=18)} AS cons_conf_idx,
       {_NUM.format(i=19)} AS euribor3m, {_NUM.format(i=20)} AS nr_employed, f[21] AS y, source_file
FROM {_FIELDS_SQL} WHERE len(f) = 21
"""

CLASS_BALANCE_SQL = f"""
SELECT (CASE f[21] WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END)::INT AS subscribed, count(*)::BIGINT AS n,
       count(*) * 100.0 / sum(count(*)) OVER () AS percent
FROM (SELECT DISTINCT array_to_string(f, ';') AS record, f FROM {_FIELDS_SQL} WHERE len(f) = 21)
GROUP BY 1
"""


# ---------------------------------------------------------------- neighbours

def neighbour_points(table: DataFrame) -> DataFrame:
    """(record, subscribed, features): standardised numeric fields of rows with no null among them."""
    complete = table.filter(F.greatest(*[F.col(c).isNull().cast("int") for c in NUMERIC_COLUMNS]) == 0)
    scaler = scaling.fit_standardizer(complete, NUMERIC_COLUMNS)
    return scaler.to_array(complete, keep=["record", LABEL]).checkpoint()


def campaign_nearest_neighbours(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Exact five nearest other contacts of every contact (Euclidean, ties by record)."""
    pts = neighbour_points(campaign_feature_table(spark, base))
    nn = neighbors.knn_join(pts, pts, k, id_col="record", exclude_self=True, exact=True)
    return nn.select("record", "rank", "neighbour", "distance")


def campaign_neighbours_approx(spark: SparkSession, base: str, k: int = 5, probes: int = 4) -> DataFrame:
    """Approximate five nearest contacts: each cell is compared with its nearest few cells only."""
    pts = neighbour_points(campaign_feature_table(spark, base))
    nn = neighbors.knn_join(pts, pts, k, id_col="record", exclude_self=True, exact=False, probes=probes)
    return nn.select("record", "rank", "neighbour", "distance")


def campaign_knn_scores(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Leave-one-out k-nearest-neighbour subscription score of every labelled contact."""
    pts = neighbour_points(campaign_feature_table(spark, base)).filter(F.col(LABEL).isNotNull())
    nn = neighbors.knn_join(pts, pts, k, id_col="record", exclude_self=True, exact=True)
    labels = pts.select(F.col("record").alias("neighbour"), F.col(LABEL).alias("_nl"))
    votes = (nn.join(labels, "neighbour")
             .groupBy("record").agg(F.avg(F.col("_nl").cast("double")).alias("score")))
    return (pts.select("record", LABEL).join(votes, "record", "left")
            .select("record", LABEL, "score",
                    F.when(F.col("score") > 0.5, 1).otherwise(0).cast("int").alias("prediction")))


def campaign_pca_variance(spark: SparkSession, base: str, k: int = 15) -> DataFrame:
    """Share of variance of each of the first k principal components of the standardised features."""
    table = campaign_feature_table(spark, base)
    # Fitting reads the rows several times: parse and de-duplicate the contacts once.
    complete = table.filter(F.greatest(*[F.col(c).isNull().cast("int") for c in NUMERIC_COLUMNS]) == 0).select(*FEATURE_COLUMNS).persist()
    scaler = scaling.fit_standardizer(complete, FEATURE_COLUMNS)
    proj = scaling.fit_projection(scaler.to_array(complete), k)
    complete.unpersist()
    rows, cum = [], 0.0
    for i, v in enumerate(proj.explained):
        cum += v
        rows.append((i + 1, float(v), cum))
    return spark.createDataFrame(rows, "component int, variance_ratio double, cumulative double")
