"""Writers: JSON Lines copies of tables and bulk-load files for a search engine.

Every writer replaces a table of Spark's catalog (see reelframe.sources.outputs)
and returns it.  The search documents are plain DataFrames of (index_name, doc)
built with to_json; the bulk files are NDJSON text (an action line, then the
document) that a search engine's bulk API loads as is.  Document ids are derived
from the rows themselves, so loading a rerun overwrites instead of adding
duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from reelframe.operators.clean import CLEAN_COLUMNS
from reelframe.sources import outputs
from reelframe.sources.raw_json import CRAWLER_KEYS, EXTRA_CRAWLER_KEYS

RECRUIT_INDEX = "recruit"


def write_json_lines(df: DataFrame, table: str) -> DataFrame:
    """One UTF-8 JSON object per line, null fields left out."""
    return outputs.replace(df, table, "json", ignoreNullFields="true", encoding="UTF-8", mode="FAILFAST")


def sink_json(clean: DataFrame, table: str) -> DataFrame:
    """The clean film table (clean columns only) as JSON Lines."""
    return write_json_lines(clean.select(*CLEAN_COLUMNS), table)


# Every key the crawler writes, in the order it writes them.
LANDED_KEYS = {k: ({**CRAWLER_KEYS, **EXTRA_CRAWLER_KEYS})[k] for k in [
    "name", "link", "type", "Năm phát hành", "Trạng thái", "Thời lượng", "Số tập", "Tình trạng",
    "Thể loại", "Đạo diễn", "Diễn viên", "Đánh giá", "content"]}


def land_raw_records(raw: DataFrame, table: str) -> DataFrame:
    """Raw film records as JSON Lines under the crawler's original keys."""
    return write_json_lines(raw.select(*[F.col(alias).alias(key) for key, alias in LANDED_KEYS.items()]), table)


def landed_fields(landed: DataFrame) -> DataFrame:
    """Records written by land_raw_records, one column per key.

    name, link, type and content keep their key as column name; the other
    keys take the name of the raw field they came from.
    """
    names = {k: (k if k in ("name", "link", "type", "content") else a) for k, a in LANDED_KEYS.items()}
    return landed.select(*[F.col(f"`{k}`").alias(n) for k, n in names.items()])


def json_document(df: DataFrame, columns: Sequence[str] | None = None) -> F.Column:
    """One JSON object per row with every column, nulls kept as JSON null.

    Floating-point NaN is written as the bare token NaN, which JSON readers
    that accept it (Python's json, Elasticsearch in lenient mode) read back as
    NaN; to_json alone would write the string "NaN".
    """
    columns = list(columns or df.columns)
    doc = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    types = {f.name: f.dataType for f in df.schema.fields}
    for c in columns:
        if isinstance(types[c], (FloatType, DoubleType)):
            doc = F.when(F.isnan(F.col(c)), F.replace(doc, F.lit(f'"{c}":"NaN"'), F.lit(f'"{c}":NaN'))) \
                .otherwise(doc)
    return doc


def search_documents(clean: DataFrame, index_name: str = RECRUIT_INDEX) -> DataFrame:
    """(index_name, doc) for every clean row, repeats included."""
    return clean.select(F.lit(index_name).alias("index_name"),
                        json_document(clean, CLEAN_COLUMNS).alias("doc"))


def with_document_id(df: DataFrame, key_columns: Sequence[str]) -> F.Column:
    """A stable document id: a hash of the key columns' JSON form."""
    return F.sha2(F.to_json(F.struct(*key_columns), {"ignoreNullFields": "false"}), 256)


def bulk_lines(index_name: str, docs: DataFrame) -> DataFrame:
    """NDJSON bulk-load text for one index: an index action with the id, then the document."""
    action = F.to_json(F.struct(F.struct(F.lit(index_name).alias("_index"),
                                         F.col("doc_id").alias("_id")).alias("index")))
    return docs.select(F.concat_ws("\n", action, F.col("doc")).alias("value"))


def write_search_indices(indices: Mapping[str, DataFrame], prefix: str) -> None:
    """Replace one table of bulk-load text per index, named ``prefix`` and the index.

    ``indices`` maps an index name to a frame of (doc_id, doc).  Every index
    is attempted even when an earlier one fails; then one error names all
    failed indices.
    """
    failed = {}
    for name, docs in indices.items():
        try:
            outputs.replace(bulk_lines(name, docs), f"{prefix}{name}", "text")
        except Exception as exc:  # any failure of one index must not stop the others
            failed[name] = exc
    if failed:
        raise RuntimeError("search index output failed for: " + ", ".join(sorted(failed))) from next(
            iter(failed.values()))


def read_bulk_documents(spark: SparkSession, prefix: str, names: Sequence[str]) -> DataFrame:
    """(index_name, doc) read back from bulk-load text."""
    out = None
    for name in names:
        lines = spark.table(f"{prefix}{name}")
        docs = lines.filter(~F.col("value").startswith('{"index":')).select(
            F.lit(name).alias("index_name"), F.col("value").alias("doc"))
        out = docs if out is None else out.unionByName(docs)
    return out


# Spark data source name of the public Elasticsearch connector (elasticsearch-spark).
SEARCH_ENGINE_FORMAT = "org.elasticsearch.spark.sql"


def documents_with_id(docs: DataFrame) -> DataFrame:
    """(doc_id, doc) as one JSON text per row with the id added as field doc_id.

    Ids made by this module are hex digests or digits and dashes, so they
    need no escaping.
    """
    body = F.expr("substr(doc, 1, length(doc) - 1)")
    sep = F.when(F.col("doc") == F.lit("{}"), F.lit("")).otherwise(F.lit(","))
    return docs.select(F.concat(body, sep, F.lit('"doc_id":"'), F.col("doc_id"), F.lit('"}')).alias("value"))


def index_into_search_engine(indices: Mapping[str, DataFrame], options: Mapping[str, str]) -> None:
    """Load each (doc_id, doc) frame into the index of its name through the connector.

    Needs the connector on the classpath and a reachable cluster (``options``
    holds es.nodes, es.port and the like).  The doc_id field becomes the
    document id, so a rerun overwrites documents instead of adding
    duplicates.  Every index is attempted; then one error names all failed
    indices.  The bulk-load folders of write_search_indices hold the same
    documents for loading without the connector.
    """
    failed = {}
    for name, docs in indices.items():
        try:
            (documents_with_id(docs).write.format(SEARCH_ENGINE_FORMAT).options(**options)
             .option("es.resource", name).option("es.input.json", "true")
             .option("es.mapping.id", "doc_id").mode("append").save())
        except Exception as exc:  # any failure of one index must not stop the others
            failed[name] = exc
    if failed:
        raise RuntimeError("search engine load failed for: " + ", ".join(sorted(failed))) from next(
            iter(failed.values()))
