"""Turn raw documents into packed training sequences.

Five stages run one after the other: drop repetitive documents, drop documents without a
recognisable language, keep one of each group of near duplicates, mask personal data, and
pack what is left into sequences.  Each stage's result is stored before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundweave.llm import language, packing, pii, quality, simhash
from fundweave.llm.queries import tokenizer_file
from fundweave.session import store_step
from fundweave.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the repetition rules."""
    return quality.keep_good_documents(docs)


#: How well a text must fit the known languages.  Labelled texts reach 0.85 and more; other scripts,
#: distant languages and random letters stay below 0.4.
LEAST_FIT = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the languages of the labelled ones, or in several of them at once.

    Texts in any other language, random letters and texts without letters go.  If no document
    is labelled, no text can be told from another and all stay.
    """
    model = language.learn_languages(docs)
    if not model.names:
        return docs
    found = language.detect_language(F.col("text"), model)
    return docs.where((found["lang"] != language.UNKNOWN) & (found["fit"] >= LEAST_FIT))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Every stored row gets a key of its own, so rows without an id are compared like any other
    (they only yield to a copy that has one), and of a row that came twice one stays.
    """
    key = "row_key"
    while key in docs.columns:
        key += "_"
    keyed = store_step(docs.withColumn(key, F.monotonically_increasing_id()), "corpus")
    groups = simhash.near_duplicate_groups(keyed, id_col=key, shingle_words=4, max_bits=4)
    first = (keyed.select(key, "doc_id").join(groups, key).groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", key)).alias("first")))
    return keyed.join(first.select(f"first.{key}"), key, "left_semi").drop(key)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind, and their new lengths."""
    return pii.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row per piece of a document in the training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir`` and return the last result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store_step(stage(spark, docs, sf_dir), "corpus")
    return docs
