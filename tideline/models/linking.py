"""Record linkage between CRM accounts and operational customers, by name and profile.

Both inputs are *profiles*: ``name``, ``industry``, ``country`` and ``employees``, plus the account's
``id`` or the ``customer_id``. Training data also has an ``account_key``, which identifies true matches.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct

from tideline.functions.columns import local_frame, struct_of
from tideline.functions.names import extract_core_name, normalize_name, spellings
from tideline.operators.ordered import asof_join
from tideline.operators.skew import SkewAwareLookup
from tideline.operators.typos import find_similar_spellings
from tideline.storage import materialize

MIN_SCORE = 0.5
REGULARIZATION = 1e-3

# Distances between an account and a customer; 0 means they agree. Missing values are treated as neutral.
_DISTANCE_FEATURES = {
    "core_edits": "least(levenshtein(account.core, customer.core), 6)",
    "name_edits": "least(levenshtein(account.plain, customer.plain), 6)",
    "other_industry": "IF(account.industry != customer.industry, 1, 0)",
    "other_country": "IF(account.country != customer.country, 1, 0)",
    "size_gap": "least(coalesce(abs(log1p(account.employees) - log1p(customer.employees)), 0), 1)",
}
# One exact match and one clear non-match, which keep the model valid when the training data has only one class.
_ANCHOR_EXAMPLES = [(0.0, 0.0, 0.0, 0.0, 0.0, 1.0), (6.0, 6.0, 1.0, 1.0, 1.0, 0.0)]


def materialize_profiles(profiles_df: DataFrame) -> DataFrame:
    """Add the normalized and core names, and materialize the profiles for :func:`generate_candidate_pairs`."""
    return materialize(
        profiles_df.withColumn("plain", normalize_name("name")).withColumn(
            "core", extract_core_name(col("plain"))
        )
    )


def generate_candidate_pairs(
    accounts_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Pair each ``account`` with a few candidate ``customer`` profiles and compute their distance features.

    The distinct spellings on both sides are fuzzy-matched first, allowing one typo in any name variant and two
    in the core name. The alphabet size bounds the number of such matches. Each account is then joined to every
    customer block with a matching spelling. Customers in a block differ only in size, so the account's two
    neighbours by size are the block's best candidates. This avoids pairing it with thousands of same-name customers.
    """
    blocks_df = customers_df.withColumn(
        "kind", F.expr("xxhash64(plain, 1, country, 2, industry, isnull(employees))")
    )
    account_names_df = accounts_df.withColumn(
        "spelling", explode(spellings(col("plain")))
    )
    customer_names_df = blocks_df.withColumn(
        "spelling", explode(spellings(col("plain")))
    )
    spelling_exprs = ["spelling", "spelling = core AS is_core"]
    similar_df = find_similar_spellings(
        account_names_df.selectExpr(*spelling_exprs),
        customer_names_df.selectExpr(*spelling_exprs),
    )
    block_names_df = customer_names_df.selectExpr(
        "kind", "spelling AS similar"
    ).distinct()
    matched_blocks_df = (
        similar_df.join(block_names_df.hint("merge"), "similar")
        .select("spelling", "kind")
        .distinct()
    )
    account_blocks_df = SkewAwareLookup.stored(matched_blocks_df, ["spelling"]).join(
        account_names_df
    )
    account_blocks_df = materialize(
        account_blocks_df.select(
            "id", "kind", _company_size_struct(lit(0).cast("long"))
        ).distinct()
    )
    customer_sizes_df = blocks_df.select(
        "kind", _company_size_struct(col("customer_id"))
    )
    neighbours_df = asof_join(
        account_blocks_df, customer_sizes_df, ["kind"], "size", "size"
    ).selectExpr(
        "id",
        "explode(array_compact(array(in_force.size.customer_id, upcoming.size.customer_id))) AS customer_id",
    )
    account_profiles_df = accounts_df.select(
        "id", struct_of(accounts_df.columns).alias("account")
    )
    pairs_df = neighbours_df.distinct().join(account_profiles_df.hint("merge"), "id")
    customer_lookup = SkewAwareLookup.stored(
        customers_df.select(
            "customer_id", struct_of(customers_df.columns).alias("customer")
        ),
        ["customer_id"],
    )
    feature_exprs = [
        f"double({expr}) AS {name}" for name, expr in _DISTANCE_FEATURES.items()
    ]
    return materialize(
        customer_lookup.join(pairs_df).selectExpr("account", "customer", *feature_exprs)
    )


def train_linker(pairs_df: DataFrame, model_path: str) -> None:
    """Fit a match classifier on the distance features of candidate pairs and save the model."""
    training_df = pairs_df.selectExpr(
        *_DISTANCE_FEATURES,
        "double(account.account_key <=> customer.account_key) AS label",
    )
    stages = [
        VectorAssembler(inputCols=list(_DISTANCE_FEATURES), outputCol="features"),
        LogisticRegression(regParam=REGULARIZATION, maxIter=25, tol=1e-4),
    ]
    anchors_df = local_frame(
        pairs_df.sparkSession, _ANCHOR_EXAMPLES, training_df.schema
    )
    Pipeline(stages=stages).fit(training_df.union(anchors_df)).save(model_path)


def find_best_matches(
    pairs_df: DataFrame, model_path: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the ``customer_id`` with the highest ``match_score`` per account ``id``, if it meets ``min_score``."""
    scored_df = (
        PipelineModel.load(model_path)
        .transform(pairs_df)
        .select(
            "account.id",
            vector_to_array(col("probability"))[1].alias("match_score"),
            "customer.customer_id",
        )
    )
    best_df = scored_df.groupBy("id").agg(
        F.expr("max(struct(match_score, customer_id)) AS best")
    )
    return best_df.filter(col("best.match_score") >= min_score).select(
        "id", "best.customer_id", "best.match_score"
    )


def _company_size_struct(customer_id: Column) -> Column:
    return struct("employees", customer_id.alias("customer_id")).alias("size")
