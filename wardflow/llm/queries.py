"""The corpus operators applied to whole tables of a folder.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame with one row
per row of the table it reads. ``documents`` holds ``doc_id, text, lang,
source``; ``pages`` holds ``page_id, url, html``; ``embeddings`` holds
``vec_id, embedding``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import byte_bpe, filter_audit, language_id, main_text, mixing, near_duplicates, pitman_yor, secrets, spellings, surrogates, token_counts, vector_links
from wardflow.llm.common import open_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document.

    Dictionaries are learned from the documents that are not held out; a
    document is held out when the CRC-32 of its id leaves 2 modulo 4.
    """
    docs = open_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    dictionaries = language_id.learn_dictionaries(docs.where(~held_out))
    found = language_id.identify_language(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", held_out.alias("held_out"), "language.*")


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    docs = open_table(spark, tables_dir, "documents")
    tokens = token_counts.token_count(spark, tokenizer_file("byte_bpe_50k.json"), F.col("text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select("doc_id", size.alias("n_bytes"), tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    docs = open_table(spark, tables_dir, "documents")
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = docs.select("doc_id", byte_bpe.encode(spark, ranks, F.col("text")).alias("ids"))
    decoded = encoded.withColumn("decoded", byte_bpe.decode(spark, ranks, F.col("ids")))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least 80 per cent alike."""
    return near_duplicates.near_duplicate_groups(open_table(spark, tables_dir, "documents"), words=2, percent=80)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's links to others with a cosine of at least 0.9, and its group."""
    return vector_links.vector_links(open_table(spark, tables_dir, "embeddings"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the plain finds, all spans."""
    found = secrets.find_secrets(open_table(spark, tables_dir, "documents"))
    count = {f"n_{kind}": F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long") for kind in ("assign", "access", "hex")}
    return found.select(
        "doc_id",
        *[column.alias(name) for name, column in count.items()],
        F.sha2(secrets.described(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        secrets.described(F.sort_array(F.concat("base", "extra"))).alias("spans"),
        "n_live",
        "n_copied",
    )


def pseudonymised_documents(spark: SparkSession, tables_dir: str, key: str = "corpus") -> DataFrame:
    """All documents with personal data replaced by surrogates."""
    return surrogates.pseudonymise(open_table(spark, tables_dir, "documents"), key)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = open_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    found = main_text.main_text(pages, result="text")
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


# Shares of the tokens that each kind of text should have in the mixture.
TARGET_SHARES = {"good": 0.86, "poor": 0.09, "toxic": 0.05}


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of some labelled documents with their domain: good, poor or toxic.

    Labels are chosen first, so only their documents are picked from the corpus.
    """
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    chosen = mixing.choose_labels(labels.select("doc_id", domain.alias("domain")))
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    # One text for each label, should an id repeat.
    return found.groupBy("doc_id", "domain").agg(F.min("text").alias("text")).select("text", "domain")


def corpus_tokens(spark: SparkSession, text: Column) -> Column:
    """Number of tokens that ``text`` has in the encoded corpus."""
    return byte_bpe.encoded_length(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"), text)


def document_mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's domain memberships and its rate in the target mixture."""
    docs = open_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = mixing.learn_domains(labelled_documents(docs, open_table(spark, tables_dir, "labels")))
    mixed = mixing.with_rates(docs, model, TARGET_SHARES, tokens=corpus_tokens(spark, F.col("text")))
    parts = [F.col("mix.parts")[i].alias(f"p_{d}") for i, d in enumerate(model.domains)]
    return mixed.select("doc_id", "mix.words", "mix.tokens", *parts, "mix.rate", "mix.copies")


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from every source, in all 120 orders."""
    docs, labels = open_table(spark, tables_dir, "documents"), open_table(spark, tables_dir, "labels")
    found = filter_audit.audit_filters(docs, labels)
    return found.withColumnsRenamed({"lost_good": "good_lost", "lost_toxic": "toxic_lost"})


def word_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long words of all documents, each with the more frequent word it is a variant of."""
    words = spellings.words_of(open_table(spark, tables_dir, "documents"))
    return spellings.group_spellings(spellings.count_words(words))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable every document is to a model learned from six sevenths of them.

    A document is held out when the CRC-32 of its id leaves 2 modulo 7.
    """
    docs = open_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = pitman_yor.fit(docs.where(~held_out))
    scored = pitman_yor.score(docs, model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.house.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        pitman_yor.perplexity().alias("perplexity"),
    )
