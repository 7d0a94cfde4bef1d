"""Preparation of a document corpus in stages.

``STAGES`` names the stages in order. Each takes ``(spark, docs, tables_dir)``
and returns a DataFrame; all but the last return the columns of ``docs``. Every
stage's result is written and read again before the next one starts, so a lost
executor costs part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import byte_bpe, language_id, mixing, near_duplicates, queries, surrogates
from wardflow.llm.common import open_table, prepare, settle


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without letters go."""
    prepare(spark)
    found = language_id.identify_language(
        docs.select(F.struct("*").alias("doc"), "text"), language_id.learn_dictionaries(docs)
    )
    return found.where(~F.col("language.rejected")).select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Rows are told apart by id and text, so different texts under one id, or
    without any, all stay.
    """
    prepare(spark)
    groups = near_duplicates.marked_groups(docs).withColumnRenamed("doc_id", "id")
    seen = groups.groupBy("id", "mark").agg(F.first("kept").alias("kept"), F.count("*").alias("times"), F.max("n_shingles").alias("n"))
    # Texts without words are like nothing; without an id they are all different rows.
    odd = settle(seen.where("not kept or (times > 1 and (n > 0 or id is not null))"), "repeated")
    same = F.col("doc.doc_id").eqNullSafe(F.col("id")) & (near_duplicates.mark(F.col("doc.text")) == F.col("mark"))
    # Held in a struct, no column of the documents clashes with those joined.
    rows = docs.select(F.struct("*").alias("doc"))
    single = rows.join(odd, same, "left_anti").select("doc.*")
    again = rows.join(odd.where("kept"), same, "left_semi").select("doc.*").dropDuplicates(["doc_id", "text"])
    return single.unionByName(again)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by surrogates."""
    prepare(spark)
    return surrogates.pseudonymise(docs, "corpus")


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as its rate in the target mixture says."""
    labelled = queries.labelled_documents(docs, open_table(spark, tables_dir, "labels"))
    rows, text = docs.select(F.struct("*").alias("doc")), "doc.text"
    tokens = queries.corpus_tokens(spark, F.col(text))
    rated = mixing.with_rates(rows, mixing.learn_domains(labelled), queries.TARGET_SHARES, text=text, result="mix", tokens=tokens)
    return rated.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("mix.copies")))).select("doc.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    prepare(spark)
    ids = byte_bpe.encode(spark, queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"), F.col("text"))
    return docs.select("doc_id", "lang", "source", ids.alias("ids")).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", replace_personal_data),
    ("mixing", mix_to_targets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after another, over the documents of a folder."""
    docs = open_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, tables_dir), name)
    return docs
