"""Secrets in text: credentials by their form, and strings that are new to their surroundings.

Three patterns find assignments to secret-like names, cloud access keys and long
hexadecimal strings.  Beyond them, long mixed strings near a sensitive word are measured:
a zstandard compressor is primed with common code identifiers and the text around the
string, and what the string still adds in bytes is its novelty.  A readable identifier
compresses away; a key does not, also if it stands there several times.  What directly
follows a secret, on the next line or after a dot, is measured too, and private keys in
PEM form are measured as a whole.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinerflow.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
PEM = re.compile(r"(?<=PRIVATE KEY-----)(?:[A-Za-z0-9+/=\s\\:,]|-(?!-))++(?=-----END)")
KINDS = ("assign", "access", "hex", "novel")

# Strings worth measuring, and the words before them that make a context sensitive.
LONG = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
SENSITIVE = re.compile(r"auth|bearer|credential|key|passphrase|passw(?:or)?d|private|pwd|secret|session|signature|token",
                       re.IGNORECASE | re.ASCII)
BEFORE = 48  # characters before a string in which a sensitive word counts
AROUND = 1024  # characters on either side that prime the compressor
VALUE = re.compile(r"""[^\s=:"']{8,}""")  # parts of a string whose repetitions nearby don't make it known
NOVELTY = 0.7  # marginal compressed bytes by character from which a string is reported

IDENTIFIERS = b" ".join(b"""
access account address algorithm api application archive argument array attribute authorization base
batch bearer boolean buffer build bytes cache callback certificate channel class client cluster column
command commit component config connection console constant container content context controller cookie
counter credentials current data database default delete description developer dictionary directory
document domain download element enabled endpoint engine environment error event example exception
execute export expression factory false field file filter format function gateway global group handler
header host http https identifier image implementation import index information initialize input instance
integer interface internal iterator json key label language length library license list listener local
location logger manager message metadata method model module network node null number object operation
option order output package parameter parent password path pattern permission platform pointer position
private process production project property protocol provider public query queue read record reference
register release remote repository request resource response result return route schema script search
secret section security select server service session setting signature source standard static status
storage stream string structure system table target template test text thread timeout token transaction
transform true type undefined update upload user username utility valid value variable version void
""".split())


def novelty(text: str, start: int, end: int) -> float:
    """Compressed bytes that text[start:end] adds, by character, when common identifiers and
    its surroundings without further occurrences of it are known."""
    # Occurrences that the border of the surroundings would cut are seen whole.
    before, after = text[max(0, start - AROUND - (end - start)):start], text[end:end + AROUND + (end - start)]
    for value in set(VALUE.findall(text, start, end)):
        before, after = (side.replace(value, "\n" * len(value)) for side in (before, after))
    around = before[-AROUND:] + "\n" + after[:AROUND]
    known = zstandard.ZstdCompressionDict(IDENTIFIERS + around.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False, write_dict_id=False)
    return (len(packer.compress(text[start:end].encode())) - len(packer.compress(b""))) / (end - start)


def _continues(gap: str) -> bool:
    """Whether what stands after `gap` directly follows what stands before it: on the next
    line or after a dot."""
    return not gap.strip(" \t\r\n.\\\"'+,") and any(c in gap for c in ".\n\\")


def _mixed(word: str) -> bool:
    """Whether a string holds both letters and digits, as random ones do."""
    return any(c.isdigit() for c in word) and any(c.isalpha() for c in word)


def _merged(spans: list[tuple[int, int, int]]) -> tuple[list[int], list[int]]:
    """(starts, ends) of the stretches that spans cover, in order and apart from each other."""
    starts, ends = [], []
    for a, _, b in sorted(spans):
        if ends and a <= ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    return starts, ends


def find_spans(text: str) -> list[tuple[int, int, int, float]]:
    """(start, number of the kind, end, novelty) of every secret, in this order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    spans = [(a, k, b, novelty(text, a, b)) for a, k, b in found]
    for m in PEM.finditer(text):
        a, b = m.span()
        body = "".join(m.group().replace("\\n", "").split())  # line breaks are no part of the key
        before = text[max(0, a - 2 * AROUND):a]
        if _mixed(body) and (new := novelty(before + body + text[b:b + 2 * AROUND], len(before), len(before) + len(body))) >= NOVELTY:
            found.append((a, 3, b))
            spans.append((*found[-1], new))
    ends = sorted(b for _, _, b in found)
    starts, reach = _merged(found)
    last = -BEFORE  # end of the last string reported below
    for m in LONG.finditer(text):
        a, b = m.span()
        word = m.group()
        known = bisect_right(ends, a)
        before = max(last, ends[known - 1]) if known else last
        if (_mixed(word)
                and (SENSITIVE.search(text, max(0, a - BEFORE), a)
                     or 0 <= before and a - before <= BEFORE and _continues(text[before:a]))
                and not ((at := bisect_left(starts, b)) and reach[at - 1] > a)
                and (new := novelty(text, a, b)) >= NOVELTY):
            spans.append((a, 3, b, new))
            last = b
    return sorted(spans)


SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("novelty", T.DoubleType())]))


@F.arrow_udf(SPANS)
def secret_spans(text: pa.Array) -> pa.Array:
    """The secrets of every text; positions count code points, the end is exclusive."""
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("novelty", pa.float64())])
    return pa.array([[{"kind": KINDS[k], "start": a, "end": b, "novelty": new}
                      for a, k, b, new in find_spans(t.as_py() or "")] for t in text], pa.list_(kind))


@F.arrow_udf(T.StringType())
def redacted(text: pa.Array) -> pa.Array:
    """Every text with each secret replaced by a mark; overlapping secrets share one."""
    out = []
    for t in text:
        t = t.as_py()
        parts, at = [], 0
        for a, _, b, _ in find_spans(t or ""):
            if a >= at:
                parts += [t[at:a], "[secret]"]
            at = max(at, b)
        out.append("".join([*parts, t[at:]]) if parts else t)
    return pa.array(out, pa.string())


def find_secrets(docs: DataFrame, text: str = "text", spans: str = "secrets") -> DataFrame:
    """`docs` with column `spans` (replaced if present): kind, start, end and novelty of every
    secret of the whole text, by start, then kind.  Null and empty texts have none."""
    return docs.withColumn(spans, secret_spans(F.col(text)))


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with every secret in column `text` replaced by "[secret]"; null stays null."""
    return docs.withColumn(text, redacted(F.col(text)))


def _spans_text(spans):
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its secrets, counted by kind."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(_spans_text(F.filter("secrets", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        _spans_text(F.col("secrets")).alias("spans"))
