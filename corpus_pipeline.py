"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages
but the last return a subset of their input rows unchanged, including any extra columns. Empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.exact_copies import drop_exact_copies
from tillhouse.llm.language import fit_language_model, filter_by_language
from tillhouse.llm.queries import pack_documents, read_table
from tillhouse.llm.simhash import drop_near_copies
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity_model
from tillhouse.session import new_scratch_path
from tillhouse.sources.tables import Table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table.

    Null and empty texts are kept, as are all documents if none is labelled toxic. Duplicate rows
    are either all kept or all dropped.
    """
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents for which no single corpus language is more likely than all the others.

    Texts that are null or contain no letters are dropped. A null ``lang`` only excludes a row from
    training. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id.

    Null text is treated as empty, null ids sort last, and identical rows are reduced to one.
    """
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each connected component.

    Documents are linked if the SimHashes of their three-word shingles differ by at most two bits.
    Texts without words form one group, null ids sort last, and identical rows are reduced to one.
    """
    return drop_near_copies(docs, shingle_words=3, max_distance=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all bytes of every document into sequences and return one row per chunk.

    Long texts are split into multiple chunks. A null or empty text yields only its end marker.
    """
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage writes a Parquet table under ``output_dir`` (a new scratch directory by default) for
    the next stage to read. Rerunning with the same ``output_dir`` skips completed stages.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_table = Table(spark, f"{output_dir}/{name}")
        if stage_table.latest() is None:
            stage_table.replace(stage(spark, docs, sf_dir))
        docs = stage_table.read()
    return docs
