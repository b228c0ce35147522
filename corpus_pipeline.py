"""From raw documents to token ids: the steps that prepare a corpus for training, in order.

Each step takes all documents that the one before it kept, and returns them with the same columns; the last one returns
ids in place of the text. A step's result is written as Parquet and read again before the next one starts, so that a
lost executor never costs more than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentfold.llm import language_id, line_dedup, near_duplicates, sentence_pieces, source_mix
from agentfold.llm.base import documents, stored
from agentfold.session import configure


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the known languages; fill in missing languages.

    A document is in none of them if it scores less for its most likely language than 99 in 100 labelled documents do.
    """
    configure(spark)
    network = language_id.train(docs)
    # Every text is scored once, for the limits and for the choice.
    found = stored(language_id.identify(docs, network), "languages")
    # Texts without letters score 0.
    limits = {language_id.UNKNOWN: 1.0} | language_id.least_scores(found)
    least = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])
    kept = found.filter(F.col("score") >= F.coalesce(least[F.col("lang_pred")], F.lit(0.0)))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many documents repeat out of all but one of them; documents stay, with their n_chars adjusted."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and documents without an id."""
    first = near_duplicates.near_duplicates(docs).filter("doc_id = group").select("doc_id").distinct()
    return docs.filter("doc_id is not null").join(first, "doc_id", "left_semi").select(*docs.columns).unionByName(
        docs.filter("doc_id is null"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for: not at all, once or twice."""
    taken = source_mix.mix_sources(docs).select(F.struct(*docs.columns).alias("row"), "copies")
    return taken.select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; ``decodes`` tells whether the ids give the text back."""
    configure(spark)
    model = sentence_pieces.PieceModel.load(sentence_pieces.model_path())
    coded = sentence_pieces.decode(sentence_pieces.encode(docs, model), model)
    same = F.col("decoded") == F.translate("text", sentence_pieces.MARK, " ")
    return coded.withColumn("n_ids", F.size("ids").cast("long")).withColumn("decodes", same).select(
        *[c for c in docs.columns if c != "text"], "ids", "n_ids", "decodes")


STAGES = [
    ("known_language", known_language),
    ("own_lines", own_lines),
    ("one_of_each_group", one_of_each_group),
    ("mixed_sources", mixed_sources),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the documents below ``sf_dir``."""
    docs = documents(configure(spark), sf_dir)
    for name, step in STAGES:
        docs = stored(step(spark, docs, sf_dir), name)
    return docs
