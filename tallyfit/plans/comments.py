"""Features, classifiers and reports for forum comments with six toxicity labels.

Features and models are always fitted on the training set only.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    count,
    desc,
    explode,
    lit,
    size,
    struct,
    unwrap_udt,
)

from tallyfit.jobs import flagging, toxicity
from tallyfit.ml import comment_models, text
from tallyfit.ml.comment_models import HashedTfIdf, training_rows
from tallyfit.ml.gradient_descent import LogisticDescent
from tallyfit.ml.skip_gram import MIN_USES, SkipGram
from tallyfit.ml.word_vectors import WordVectorModel
from tallyfit.operators.counting import count_elements
from tallyfit.operators.neighbours import nearest_by_cosine
from tallyfit.operators.ranking import number_rows, top_k_per_group
from tallyfit.session import cached, repartition_for_parallelism
from tallyfit.sources import comment_files
from tallyfit.sources.storage import create_scratch_folder
from tallyfit.sources.tables import LABELS, read_table, create_small_dataframe

COMPARED_BUCKETS = (100, 1000)
SWEPT_BUCKETS = (100, 1000, 10_000, 100_000)
N_TOP_TERMS = 20
N_NEIGHBOURS = 10


def _read_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "comments_train")


def _read_comment_sets(spark: SparkSession, sf_dir: str) -> toxicity.CommentSets:
    table_names = ("comments_train", "comments_test", "comments_test_labels")
    return toxicity.CommentSets(
        *(read_table(spark, sf_dir, name) for name in table_names)
    )


def _read_texts(
    spark: SparkSession, sf_dir: str, table: str = "comments_train"
) -> DataFrame:
    return repartition_for_parallelism(
        read_table(spark, sf_dir, table).select("id", "comment_text")
    )


def _tokens(
    spark: SparkSession, sf_dir: str, table: str = "comments_train"
) -> DataFrame:
    return (
        text.WordTokenizer()
        .transform(_read_texts(spark, sf_dir, table))
        .drop("comment_text")
    )


def _term_counts(
    spark: SparkSession, sf_dir: str, table: str = "comments_train"
) -> DataFrame:
    return text.build_hashing_tf().transform(_tokens(spark, sf_dir, table))


def label_describe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute summary statistics for the six training labels."""
    return toxicity.describe_labels(_read_train(spark, sf_dir))


def evaluation_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join test comments to their integer labels, excluding unscored comments."""
    _, test, test_labels, _ = _read_comment_sets(spark, sf_dir)
    return comment_files.evaluation_pairs(
        test.select("id", "comment_text"),
        comment_files.with_integer_labels(test_labels),
    )


def comment_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize each training comment and count its tokens before and after stop word removal."""
    words = text.WordTokenizer(outputCol="words", stopWords=[]).transform(
        _read_texts(spark, sf_dir)
    )
    tokens = F.filter("words", lambda word: ~word.isin(*text.STOP_WORDS))
    return words.withColumn("tokens", tokens).select(
        "id",
        size("words").alias("n_words"),
        size("tokens").alias("n_tokens"),
        array_join("tokens", " ").alias("tokens"),
    )


def hashed_term_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each training comment's sparse term counts over 1000 hash buckets."""
    return (
        _term_counts(spark, sf_dir)
        .select("id", text.explode_sparse_vector("term_counts").alias("bucket", "tf"))
        .withColumn("tf", col("tf").cast("int"))
    )


def idf_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the document frequency and IDF of each of the 1000 hash buckets."""
    return text.BucketIdf().count(_term_counts(spark, sf_dir)).to_table(spark)


def tfidf_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the non-zero TF-IDF weights of all training and test comments."""
    train, test = (
        _term_counts(spark, sf_dir, f"comments_{split}").withColumn(
            "dataset", lit(split)
        )
        for split in ("train", "test")
    )
    return (
        text.BucketIdf()
        .fit(train)
        .transform(train.unionByName(test))
        .select(
            "dataset",
            "id",
            text.explode_sparse_vector("features").alias("bucket", "weight"),
        )
        .filter(col("weight") != 0)
    )


def word_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return tokens occurring at least five times, with counts, indexed by descending frequency."""
    word_counts = (
        count_elements(_tokens(spark, sf_dir), "tokens")
        .toDF("word", "n_uses", "n_comments")
        .filter(col("n_uses") >= MIN_USES)
    )
    return number_rows(word_counts, [desc("n_uses"), "word"], "word_index").rows


def hash_collision_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each hash bucket's distinct term count and top term, for 100 and 1000 buckets."""
    # Hash each distinct term only once: the smaller bucket count divides the larger.
    terms = (
        _tokens(spark, sf_dir)
        .select(text.explode_tokens().alias("term"))
        .groupBy("term")
        .count()
    )
    hashed = text.build_hashing_tf(max(COMPARED_BUCKETS)).transform(
        terms.withColumn("tokens", array("term"))
    )
    return (
        hashed.withColumn("n_buckets", explode(lit(list(COMPARED_BUCKETS))))
        .withColumn(
            "bucket", unwrap_udt("term_counts")["indices"][0] % col("n_buckets")
        )
        .groupBy("n_buckets", "bucket")
        .agg(
            count("*").alias("n_terms"),
            F.sum("count").alias("n_uses"),
            F.min(struct(-col("count"), "term"))["term"].alias("top_term"),
            (F.max("count") / F.sum("count")).alias("top_share"),
        )
    )


def label_top_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 terms per label whose comments have the highest positive rate."""
    agg_exprs = [
        expr
        for label in LABELS
        for expr in (count(label).alias(f"n_{label}"), F.sum(label).alias(label))
    ]
    term_stats = (
        training_rows(_read_train(spark, sf_dir))
        .withColumn("term", explode(array_distinct("tokens")))
        .groupBy("term")
        .agg(*agg_exprs)
        .select(
            "term", comment_models.per_label(LABELS, n_comments="n_{}", n_positive="{}")
        )
        .filter((col("n_comments") >= text.MIN_DOC_FREQ) & (col("n_positive") > 0))
        .withColumn("positive_share", col("n_positive") / col("n_comments"))
    )
    sort_order = [desc("positive_share"), desc("n_comments"), "term"]
    return top_k_per_group(term_stats, ["label"], sort_order, N_TOP_TERMS).select(
        "label", "rank", "term", "n_comments", "n_positive", "positive_share"
    )


def tfidf_logistic_gd(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return toxicity classifier weights, bias last, after 20 gradient steps on sparse TF-IDF."""
    estimator = LogisticDescent(
        labelCol="toxic", maxIter=20, numFeatures=text.N_BUCKETS, handleInvalid="skip"
    )
    train = text.build_hashing_tf().transform(
        training_rows(_read_train(spark, sf_dir), ["toxic"])
    )
    with cached(train.select("term_counts", "toxic")) as hashed:
        model = estimator.fit(text.BucketIdf().fit(hashed).transform(hashed))
    weights = enumerate([*model.weights, model.bias])
    return create_small_dataframe(spark, weights, "position int, weight double")


def multilabel_classify(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a probability and a binary prediction for each test comment and label."""
    model = HashedTfIdf().fit(training_rows(_read_train(spark, sf_dir)))
    return comment_models.label_probabilities(
        model.stages, _read_texts(spark, sf_dir, "comments_test")
    )


def prediction_describe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize how often each label is predicted on the evaluation set."""
    comments = _read_comment_sets(spark, sf_dir)
    model = HashedTfIdf().fit(training_rows(comments.train))
    return toxicity.describe_predictions(toxicity.score_pairs(model, comments))


def tfidf_bucket_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute test ROC AUC per label for hash bucket counts from 100 to 100,000."""
    featurizers = [HashedTfIdf(n_buckets) for n_buckets in SWEPT_BUCKETS]
    rows = [
        (
            study.featurizer.n_buckets,
            result.label,
            study.model.n_active,
            result.n_test,
            result.auc,
        )
        for study in toxicity.run_studies(
            _read_comment_sets(spark, sf_dir), featurizers
        )
        for result in study.quality
    ]
    schema = "n_buckets int, label string, n_active bigint, n_test bigint, auc double"
    return create_small_dataframe(spark, rows, schema)


def comment_threshold_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the flagging threshold per label that maximizes F1 on the labelled test comments."""
    comments = _read_comment_sets(spark, sf_dir)
    return flagging.train_flagger(
        comments, "toxic", create_scratch_folder(spark, "flagger")
    )


def word2vec_fit(spark: SparkSession, sf_dir: str, seed: int = 0) -> DataFrame:
    """Train 200-dimensional skip-gram vectors for tokens occurring at least five times."""
    vectors = SkipGram(seed=seed).fit(_tokens(spark, sf_dir)).vectors
    return vectors.withColumn("vector", col("vector").cast("array<double>"))


def word2vec_embed(spark: SparkSession, sf_dir: str, seed: int = 0) -> DataFrame:
    """Train, save and reload word vectors, then embed each test comment as its mean word vector."""
    model_path = f"{create_scratch_folder(spark, 'models')}/word-vectors"
    SkipGram(seed=seed, outputCol="vector").fit(_tokens(spark, sf_dir)).save(model_path)
    embedded = WordVectorModel.load(model_path).transform(
        _tokens(spark, sf_dir, "comments_test")
    )
    return embedded.select("id", size("tokens").alias("n_tokens"), "n_known", "vector")


def word2vec_neighbours(spark: SparkSession, sf_dir: str, seed: int = 0) -> DataFrame:
    """Find each word's 10 nearest neighbours by cosine similarity, to inspect the embeddings."""
    model = SkipGram(seed=seed).fit(_tokens(spark, sf_dir))
    return nearest_by_cosine(model.vectors, "word", "vector", N_NEIGHBOURS)
