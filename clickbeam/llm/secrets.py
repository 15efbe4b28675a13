"""Scan for secrets, with a random forest that removes false positives.

Candidates are long runs of key characters, and values of any length and characters
that are assigned, follow a word such as "password", or stand before the @ of an
address. The forest judges them by their shape (length, changes between kinds of
characters, parts that are common words) and by their place (paths, quotes,
assignments and neighbouring words), as learned from labelled findings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickbeam.llm.textscan import column, pieces

#: Labelled findings that train the forest at most; words of its dictionary and neighbour table.
SAMPLE_FINDINGS, DICTIONARY_WORDS, NEIGHBOUR_WORDS = 20_000, 5_000, 1_000
TREES, DEPTH = 40, 8

_RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: A value in quotes, or else up to white space or the next assignment in a list or query.
_VALUE = r"""(?:"([^"\n]+)"|'([^'\n]+)'|((?:(?![,;&?]["']?[\w.-]+["']?[:=])\S)+))"""
_ASSIGNED = re.compile(r"""(?<=[\w"'\])\s])(?::=|=>|==?|:(?!//))\s*+""" + _VALUE)
_CREDENTIAL = (r"(?:pass(?:word|wort|wd|phrase|code|e)?|kennwort|contraseña|clave|pwd|pw|pin|secret|geheimnis|token|bearer|basic|credentials?|auth|"
               r"(?:api|access|private|secret|account|encryption|signing)?[ _-]?key)s?")
_AFTER_WORD = re.compile(rf"""(?<![^\W_]){_CREDENTIAL}(?![^\W_])["'\]]{{0,2}}(?:\s*+(?::=|=>|==?|:)\s*+|\s++(?:(?:is|was|ist|lautet|est|es)\b:?\s++)?)""" + _VALUE, re.IGNORECASE)
_NAMED = re.compile(rf"(?<![^\W_]){_CREDENTIAL}(?![^\W_])", re.IGNORECASE)
_ADDRESS = re.compile(r'[^\s"<>]+')
_WORD = re.compile(r"[^\W\d_]+")
#: Characters beside a candidate that are looked at.
_CONTEXT = 60


@dataclass
class SecretModel:
    """A forest with the words that its features refer to."""

    forest: RandomForestClassificationModel
    dictionary: frozenset[str]
    before: dict[str, float]
    after: dict[str, float]


def _kind(char: str) -> int:
    return 0 if char.islower() else 1 if char.isupper() else 2 if char.isdigit() else 3


def candidates(text: str) -> list[tuple[int, int]]:
    """Character ranges that may be secrets, in order. They overlap where one value lies in another."""
    found = {x.span() for x in _RUN.finditer(text)}
    for x in (y for pattern in (_ASSIGNED, _AFTER_WORD) for y in pattern.finditer(text)):
        start, stop = x.span(x.lastindex)
        found.add((start, stop if x.lastindex < 3 else start + len(x[3].rstrip(".,;:)]}>'\""))))
    for x in _ADDRESS.finditer(text) if "@" in text else ():
        start = x.start()
        for part in x[0].split("://") if "@" in x[0] else ():
            colon, at = part.find(":"), part.rfind("@")
            if 0 <= colon < at - 1:
                found.add((start + colon + 1, start + at))
            start += len(part) + 3
    return sorted(x for x in found if x[0] < x[1])


def _neighbours(text: str, start: int, stop: int) -> tuple[str, str]:
    """The nearest words before and after a candidate, in lower case."""
    before = _WORD.findall(text[max(0, start - _CONTEXT):start])
    after = _WORD.search(text[stop:stop + _CONTEXT])
    return before[-1].lower() if before else "", after[0].lower() if after else ""


def features(text: str, start: int, stop: int, dictionary: frozenset[str], before: dict[str, float], after: dict[str, float]) -> list[float]:
    """What the forest sees of a candidate. Unknown neighbours count as even chances."""
    found = text[start:stop]
    kinds = [_kind(x) for x in found]
    words = [x for x in _WORD.findall(found) if len(x) > 2]
    left, right = text[max(0, start - 3):start], text[stop:stop + 1]
    previous, following = _neighbours(text, start, stop)
    return [
        float(len(found)),
        sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / len(found),
        kinds.count(2) / len(found),
        len(set(found.lower())) / len(found),
        sum(len(x) for x in words if x.lower() in dictionary) / len(found),
        float(len(max(words, key=len, default=""))),
        float(found.count("/") + left.endswith((".", "/")) + (right in (".", "/") and bool(right))),
        float(left[-1:] in ("'", '"') and right in ("'", '"') and bool(right)),
        float("=" in left or ":" in left),
        kinds.count(3) / len(found),
        float(right == "@"),
        float(bool(_NAMED.search(text[max(0, start - 24):start]))),
        before.get(previous, 0.5),
        after.get(following, 0.5),
    ]


def fit_secret_model(findings: DataFrame, sample_findings: int = SAMPLE_FINDINGS, seed: int = 3) -> SecretModel:
    """Train on at most ``sample_findings`` labelled findings, chosen by a hash.

    ``findings`` has ``text``, the character range ``start`` to ``stop`` of the finding
    in it, and ``is_secret``. Rows with a null are ignored. Both labels must occur.
    """
    spark = findings.sparkSession
    near = F.greatest(F.col("start") - 200, F.lit(0))
    rows = (findings.where("text is not null and start is not null and stop > start and is_secret is not null").orderBy(F.xxhash64("text", "start"), "text", "start").limit(sample_findings)
            .select(F.col("text").substr(near + 1, F.col("stop") - near + 200).alias("text"), (F.col("start") - near).alias("start"), (F.col("stop") - near).alias("stop"),
                    F.col("is_secret").cast("double").alias("label")).collect())
    labels = {x["label"] for x in rows}
    if labels != {0.0, 1.0}:
        raise ValueError("labelled findings must hold both secrets and false positives")
    words = Counter(y.lower() for x in rows for y in _WORD.findall(x["text"][:x["start"]] + " " + x["text"][x["stop"]:]) if len(y) > 2)
    dictionary = frozenset(x for x, n in sorted(words.items(), key=lambda x: (-x[1], x[0]))[:DICTIONARY_WORDS] if n > 1)
    tables = []
    for side in (0, 1):
        seen, secret = Counter(), Counter()
        for x in rows:
            word = _neighbours(x["text"], x["start"], x["stop"])[side]
            seen[word] += 1
            secret[word] += x["label"]
        tables.append({x: (secret[x] + 2) / (n + 4) for x, n in seen.most_common(NEIGHBOUR_WORDS) if n > 4})
    data = [(features(x["text"], x["start"], x["stop"], dictionary, *tables), x["label"]) for x in rows]
    training = spark.createDataFrame(data, "features array<double>, label double").select(array_to_vector("features").alias("features"), "label")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed, minInstancesPerNode=3).fit(training)
    return SecretModel(forest, dictionary, *tables)


def scan_secrets(docs: DataFrame, model: SecretModel, threshold: float = 0.5) -> DataFrame:
    """Find the secrets in whole texts.

    Returns one row per finding: ``doc_id``, ``start`` and ``stop`` (characters of the
    text) and ``chance``. A secret within a longer value can be found with and without
    the rest of that value. Null and empty texts have none; repeated rows repeat
    their findings. Other columns are ignored.
    """
    words = (model.dictionary, model.before, model.after)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = {"row": [], "start": [], "stop": [], "features": []}
            for row, text in enumerate(column(piece.batch, "text").to_pylist()):
                for start, stop in candidates(text or ""):
                    for name, value in zip(found, (row, start, stop, features(text, start, stop, *words)), strict=True):
                        found[name].append(value)
            ids = column(piece.batch, "doc_id").take(pa.array(found["row"], pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(found["start"], pa.int64()), pa.array(found["stop"], pa.int64()), pa.array(found["features"], pa.list_(pa.float64()))],
                                             ["doc_id", "start", "stop", "features"])

    rows = docs.select("doc_id", "text")
    schema = rows.select("doc_id", F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("stop"), F.expr("cast(array() as array<double>)").alias("features")).schema
    judged = model.forest.transform(rows.mapInArrow(judge, schema).withColumn("features", array_to_vector("features")))
    return judged.select("doc_id", "start", "stop", vector_to_array("probability")[1].alias("chance")).where(F.col("chance") >= threshold)
