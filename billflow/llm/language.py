"""Language identification by compression.

Each language gets a zstandard dictionary of raw sample text. A document is encoded
once with every dictionary; the language whose dictionary gives the fewest bytes wins,
because its sample already holds the document's words. When the runner-up comes close,
the document is marked as rejected: it is too short, mixed, or in an unknown language.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from billflow.llm import scan
from billflow.sources.tables import read_table

UNKNOWN = "und"

#: Different documents sampled for each language (about).
SAMPLE_DOCUMENTS = 512
LEVEL = 5
#: Texts are encoded in pieces of so many bytes, each with the whole dictionary at hand: later parts of a long text can't
#: lean on earlier ones instead.
PIECE_BYTES = 1 << 14
#: Bytes of texts that are held in several forms at once.
PORTION_BYTES = 1 << 20
#: A document is rejected when the best encoding is not this much smaller than the second.
LEAST_MARGIN = 0.004


def contents(column: pa.Array) -> list[bytes]:
    """Whole texts in lower case, so that a word at the start of a sentence is known too; null is empty."""
    return pc.fill_null(pc.utf8_lower(column), "").cast(pa.large_binary()).to_pylist()


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """Dictionaries by language, from the whole texts of a sample of labelled documents.

    Documents are drawn by a hash of their text, about ``SAMPLE_DOCUMENTS`` different ones
    for each language and at least one, so the sample that reaches the driver does not grow with
    the input. Copies count once: however many there are, the other texts keep their share.
    Rows without a language or text are not used; an empty table gives no dictionary.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / float(1 << 40)
    different = known.select("lang", draw.alias("draw")).distinct()
    counts = different.groupBy("lang").agg(F.count("*").alias("texts"), F.min("draw").alias("least")).collect()
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for r in counts for x in (r["lang"], max(SAMPLE_DOCUMENTS / r["texts"], r["least"]))))
    drawn = known.where(draw <= share[F.col("lang")])
    samples: dict[str, list[str]] = {}
    for row in drawn.distinct().orderBy("lang", F.xxhash64("text")).collect():
        samples.setdefault(row["lang"], []).append(row["text"])
    return {k: b"\n".join(contents(pa.array(v))) for k, v in sorted(samples.items())}


def identify(
    documents: DataFrame, dictionaries: dict[str, bytes], text: str = "text", least_margin: float = LEAST_MARGIN
) -> DataFrame:
    """``documents`` plus ``lang_pred``, ``lang_score`` and ``lang_rejected`` (columns of these names are replaced).

    ``lang_score`` is the share of bytes saved against the second-best language, 0 to 1.
    Texts that are null or hold no letter are ``und`` with score 0 and rejected, as is every
    text when no dictionary is given. A tie goes to the first language in alphabetical order.
    """
    added = "lang_pred string, lang_score double, lang_rejected boolean"
    rows = documents.drop("lang_pred", "lang_score", "lang_rejected")
    names = sorted(dictionaries)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = []
        for name in names:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            encoders.append(
                zstandard.ZstdCompressor(
                    level=LEVEL, dict_data=content, write_content_size=False, write_checksum=False, write_dict_id=False
                )
            )
        for batch in scan.portions(batches, PORTION_BYTES):
            column = batch.column(batch.schema.get_field_index(text))
            lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_pylist()
            found = []
            for has_letter, content in zip(lettered, contents(column)):
                pieces = [content[begin : begin + PIECE_BYTES] for begin in range(0, len(content), PIECE_BYTES)]
                sizes = [sum(len(encoder.compress(piece)) for piece in pieces) for encoder in encoders] if has_letter else []
                if not sizes:
                    found.append((UNKNOWN, 0.0, True))
                    continue
                best, second = (sorted(sizes) + [2 * sizes[0]])[:2]
                score = (second - best) / second
                found.append((names[sizes.index(best)], score, score < least_margin))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*found), (pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(columns or [pa.array([], t) for t in (pa.string(), pa.float64(), pa.bool_())])],
                [*batch.schema.names, "lang_pred", "lang_score", "lang_rejected"],
            )

    schema = StructType(list(rows.schema.fields))
    for field in added.split(", "):
        schema = schema.add(*field.split(" "))
    return rows.mapInArrow(encode, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones.

    The quarter whose id has checksum remainder 2 is held out, to measure accuracy on it.
    """
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    dictionaries = learn(documents.where(~held_out))
    found = identify(documents.select("doc_id", "text"), dictionaries)
    return found.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_rejected"
    )
