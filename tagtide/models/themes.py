"""Discover themes in posts with LDA topic modelling.

Individual posts are too short for a topic model, and on a multilingual feed it finds languages rather than themes.
Posts are therefore pooled by each of their hashtags (Mehrotra et al., 2013), and LDA is fitted on the pools. Only
terms that are concentrated in some pool are kept, which removes stop words in every language without a stop list.
"""

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    get,
    lit,
    max_by,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tagtide.functions.columns import with_pushdown_barrier
from tagtide.functions.text import text_tags, words
from tagtide.functions.times import utc_date
from tagtide.operators.decoding import decode_timed_posts
from tagtide.operators.ranking import last_per_key
from tagtide.operators.skew import salt, skew_join
from tagtide.schemas import LOG_ORDER
from tagtide.workspace import materialize, materialize_with_metrics

_UNTAGGED = ""
_LDA_ITERATIONS = 20
_TOP_WORDS_PER_THEME = 10


def discover_daily_themes(
    messages: DataFrame,
    themes: int = 20,
    seed: int = 1,
    min_term_count: int = 3,
    min_concentration: float = 0.4,
    max_features: int = 2**18,
) -> DataFrame:
    """Return the top words, post count and share of daily posts for each day and theme in the JSON topic.

    A term is *discriminative* if some pool contains it at least ``min_term_count`` times and holds at least
    ``min_concentration`` of the occurrences expected outside that pool by chance. The model trains on every occurrence
    of these terms. They are hashed to at most ``max_features`` features, so in a very large feed some collide, but
    none are dropped.

    Each post is counted once, under its most likely theme. Posts with no discriminative terms get a null theme.
    """
    posts = materialize(_extract_post_terms(messages))
    selected_terms = materialize(
        _select_discriminative_terms(posts, min_term_count, min_concentration)
    )
    if selected_terms.isEmpty():
        null_theme = {
            "topic_id": lit(None).cast("int"),
            "main_words": lit(None).cast("string"),
        }
        themed_posts = posts.withColumns(null_theme)
    else:
        themed_posts = _assign_themes(
            materialize(_with_features(posts, selected_terms, max_features)),
            themes,
            seed,
            max_features,
        )
    counts = themed_posts.groupBy("topic_id", "main_words", "post_day").agg(
        count("*").alias("posts")
    )
    daily_total = F.sum("posts").over(Window.partitionBy("post_day"))
    return counts.withColumn("post_share", col("posts") / daily_total)


def pool_documents(posts: DataFrame, length: int = 2_000) -> DataFrame:
    """Combine the ``terms`` of each pool's posts into documents of about ``length`` terms each.

    Posts without a hashtag are unrelated, so each becomes a separate document.
    """
    pooled_posts = posts.filter(size("terms") > 0).withColumn("pool", explode("pools"))
    part_counts = pooled_posts.groupBy("pool").agg(
        ceil(F.sum(size("terms")) / length).alias("parts")
    )
    part_id = when(col("pool") == _UNTAGGED, col("id")).otherwise(
        pmod(xxhash64("id"), "parts")
    )
    documents = skew_join(pooled_posts, part_counts, ["pool"]).groupBy(
        "pool", part_id.alias("part")
    )
    return documents.agg(flatten(collect_list("terms")).alias("terms"))


def _extract_post_terms(messages: DataFrame) -> DataFrame:
    """Deduplicate posts with non-null text and return each one's id, day, pools, and distinct words and hashtags."""
    decoded_posts = (
        decode_timed_posts(messages, "id", "text")
        .select("post.id", "post.text", "event_time", *LOG_ORDER)
        .dropna(subset=["id", "text"])
    )
    hashtags = transform("tags", lambda tag: concat(lit("#"), tag))
    return (
        last_per_key(decoded_posts, ["id"], LOG_ORDER)
        .withColumn("tags", with_pushdown_barrier(text_tags("text")))
        .select(
            "id",
            utc_date(coalesce("event_time", "logged_at")).alias("post_day"),
            when(size("tags") > 0, col("tags"))
            .otherwise(lit([_UNTAGGED]))
            .alias("pools"),
            array_union(words("text"), hashtags).alias("terms"),
        )
    )


def _select_discriminative_terms(
    posts: DataFrame, min_term_count: int, min_concentration: float
) -> DataFrame:
    """Return each ``term`` that is strongly overrepresented in a pool relative to pool size, with its ``term_uses``."""
    pooled_terms = posts.withColumn("term", explode("terms")).withColumn(
        "pool", explode("pools")
    )
    pool_term_counts = (
        pooled_terms.groupBy("pool", "term")
        .count()
        .filter(col("count") >= min_term_count)
    )
    term_counts, totals = materialize_with_metrics(
        posts.select(explode("terms").alias("term"))
        .groupBy("term")
        .agg(count("*").alias("term_uses")),
        uses=F.sum("term_uses"),
    )
    pool_share = (F.sum(size("terms")) / lit(totals["uses"])).alias("pool_share")
    pools = posts.withColumn("pool", explode("pools")).groupBy("pool").agg(pool_share)
    excess_share = col("count") / col("term_uses") - col("pool_share")
    return (
        skew_join(pool_term_counts, pools, ["pool"])
        .transform(skew_join, term_counts, ["term"])
        .filter(excess_share >= min_concentration * (1 - col("pool_share")))
        .select("term", "term_uses")
        .distinct()
    )


def _with_features(
    posts: DataFrame, selected_terms: DataFrame, max_features: int
) -> DataFrame:
    """Return all posts with only their selected terms, each mapped to the most frequent term in its hash bucket."""
    bucket_window = Window.partitionBy(salt("term", salts=max_features))
    features = selected_terms.withColumn(
        "feature", max_by("term", struct("term_uses", "term")).over(bucket_window)
    )
    occurrences = skew_join(
        posts.select("id", explode("terms").alias("term")), features, ["term"]
    )
    post_features = occurrences.groupBy("id").agg(
        collect_list("feature").alias("terms")
    )
    return (
        posts.drop("terms")
        .join(post_features, "id", "left")
        .withColumn("terms", coalesce("terms", array()))
    )


def _assign_themes(
    posts: DataFrame, themes: int, seed: int, max_features: int
) -> DataFrame:
    """Fit LDA on the pools and assign each post the ``topic_id`` and ``main_words`` of its most likely theme."""
    documents = materialize(pool_documents(posts))
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=max_features
    ).fit(documents)
    lda = LDA(
        k=themes,
        maxIter=_LDA_ITERATIONS,
        subsamplingRate=1,
        learningOffset=1,
        optimizeDocConcentration=False,
        seed=seed,
    )
    model = lda.fit(vectorizer.transform(documents))

    vocabulary = vectorizer.vocabulary
    topics = sorted(model.describeTopics(_TOP_WORDS_PER_THEME).collect())
    top_words = [
        " ".join(vocabulary[index] for index in topic.termIndices) for topic in topics
    ]

    max_weight = array_max("weights")
    dominant_topic = when(max_weight > 0, array_position("weights", max_weight) - 1)
    return (
        model.transform(vectorizer.transform(posts))
        .withColumn(
            "weights", with_pushdown_barrier(vector_to_array("topicDistribution"))
        )
        .withColumn("topic_id", dominant_topic.cast("int"))
        .withColumn("main_words", get(lit(top_words), "topic_id"))
    )
