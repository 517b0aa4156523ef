"""Secret scans: long random-looking strings, sorted from harmless ones by a random forest.

Candidates are long runs of key characters anywhere in a text.  Most are words, paths or
identifiers.  A forest judges each by its length, its character transitions, how much of it the
surrounding words cover, paths, and the words next to it.  It learns from random keys, plain names,
and identifiers such as digests and commit numbers, which are made like keys and only
differ by what they are called.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xmlzones.llm import units
from xmlzones.llm.tables import documents_of

# Equals signs at the end are padding; one before more key characters assigns a value.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
_NAMED = re.compile(r"(?i)(token|secret|passw|key|auth|credential)\w*\W{0,4}$")
# What is called one of these, or stands before a file's name as in lists of checksums, is an identifier.
_IDENTIFIER = re.compile(r"(?i)(?<![a-z])(sha|md5|commit|digest|checksum|hash|etag|isbn|uuid|guid|revision|integrity)[\w-]*(\W+\w+)?\W{0,4}$")
_FILE_AFTER = re.compile(r" [ *][\w./-]+\.\w+")
_ASSIGNED = re.compile(r"""[=:]\s*["']?$""")
_NOT_HEX = re.compile(r"[^0-9A-Fa-f-]")
_RUN = re.compile(r"[A-Za-z]{3,}")
_KINDS = str.maketrans({**{c: "0" for c in "0123456789"}, **{chr(c): "a" for c in range(97, 123)}, **{chr(c): "A" for c in range(65, 91)}})

FEATURES = [
    "length", "digits", "transitions", "vowels", "pairs", "dictionary", "parts", "hex", "path", "named", "identifier", "assigned", "quoted",
]
# Characters on each side of a candidate whose words may cover it.
NEARBY = 500
# Given labelled findings to train on at most; more would not change such a small model.
TRAINING_ROWS = 20_000
# Examples of each class that are made to train on.
EXAMPLES = 3_000

_LOWER, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"
_ALPHABETS = [
    _DIGITS + "abcdef",
    _DIGITS + "ABCDEF",
    _LOWER + _DIGITS,
    _LOWER.upper() + "234567",
    _LOWER + _LOWER.upper(),
    _LOWER + _LOWER.upper() + _DIGITS,
    _LOWER + _LOWER.upper() + _DIGITS + "+/",
    _LOWER + _LOWER.upper() + _DIGITS + "-_",
]
_WORDS = """about access account address application archive article authentication available backup between board
building category century change channel children church client collection comment common community company
configuration connection content control country credential customer database default department description
development directory display document domain download education element encoding energy engine environment error
event example exception family federal feature file filter folder format function general government group handler
header history house image important index information input institute instance interface international item
journal key language level library list local management manager member message method model module mountain name
national network number object office option order output package page parameter password people picture policy
position primary process product profile program project property public query record reference release report
request research resource response result school science search secret section secure select server service session
setting simple social source south special standard state station status storage stream street string structure
student style summer support system table target team template test text theme thread time title token tree type
union university update user utility value version video view village water window winter world writer year
bericht deutsch forschung geschichte gesellschaft herbst hochschule landschaft recht rechts schaft schiff schnitt schrift
schritt schule schutz sprache stadt strecke wirtschaft wissenschaft annales bonheur chambre chercher entreprise longtemps
printemps trabajo siempre nombre hombre ciencias desarrollo construcciones
""".split()
# Pairs of letters that follow each other in words; of random pairs, about four in ten do.
_PAIRS = {word[i : i + 2] for word in _WORDS for i in range(len(word) - 1)}
_REFERENCES = [
    ("commit ", " fixed it"),
    ("sha256:", "\n"),
    ("SHA-256 of the file: ", ""),
    ("md5 = ", "\n"),
    ('digest="', '"'),
    ("checksum ", "."),
    ("ISBN ", ","),
    ("uuid: ", "\n"),
    ("\n", "  archive.tar.gz\n"),
    ('"hash": "', '"'),
]
_SURROUNDINGS = [
    ("", ""),
    ("see ", " for more"),
    ("Bearer ", "\n"),
    ("\n", "\n"),
    ('token = "', '"'),
    ("secret: '", "'"),
    ("API_KEY=", "\n"),
    ("https://a.example/?key=", "&page=2"),
    ("password: ", ""),
    ('name = "', '"'),
    ("title=", " "),
    ("(", ")"),
]


def describe(text: str, start: int, end: int) -> list[float]:
    """The FEATURES of the candidate at these places of a text."""
    found, before, after = text[start:end], text[max(0, start - 40) : start], text[end : end + 40]
    kinds = found.translate(_KINDS)
    # Runs of letters that the text also uses nearby count as covered by its words.
    # Copies of the candidate itself are no such use.
    runs = _RUN.findall(found)
    others = f"{text[max(0, start - NEARBY) : start]} {text[end : end + NEARBY]}".replace(found, " ")
    covered = sum(len(run) for run in runs if run in others)
    pairs = [run[i : i + 2].lower() for run in runs for i in range(len(run) - 1)]
    return [
        float(len(found)),
        kinds.count("0") / len(found),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / len(found),
        sum(found.count(c) for c in "aeiouAEIOU") / len(found),
        sum(pair in _PAIRS for pair in pairs) / max(1, len(pairs)),
        covered / len(found),
        sum(found.count(c) for c in "-_/") / len(found),
        float(not _NOT_HEX.search(found)),
        float(found.count("/") + before.endswith(("/", ".", "\\"))),
        float(bool(_NAMED.search(before))),
        float(bool(_IDENTIFIER.search(before) or _FILE_AFTER.match(after))),
        float(bool(_ASSIGNED.search(before))),
        float(before[-1:] in ("'", '"') and before[-1:] == after[:1]),
    ]


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in units.slices(batches):
        rows, places = [], []
        for i, text in enumerate(batch.column("text").to_pylist()):
            for found in CANDIDATE.finditer(text or ""):
                rows.append((found.start(), found.end(), *describe(text, found.start(), found.end())))
                places.append(i)
        if rows:
            columns = [batch.column("doc_id").take(pa.array(places)), *map(pa.array, zip(*rows))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "end", *FEATURES])


def _random_key(rng: random.Random) -> str:
    """Like a key: characters drawn at random from one of the usual alphabets, often hexadecimal."""
    alphabet = rng.choice(_ALPHABETS[:2] if rng.random() < 0.4 else _ALPHABETS)
    key = "".join(rng.choices(alphabet, k=rng.choice((16, 20, 24, 32, 40, 43, 64, 88))))
    return key + rng.choice(("", "", "=", "=="))


def _plain_name(rng: random.Random) -> str:
    """Harmless: words joined as in identifiers, paths and titles, long numbers, or rules."""
    kind, words = rng.randrange(9), rng.choices(_WORDS, k=rng.randint(3, 7))
    if kind == 0:
        return "".join(rng.choices("0123456789", k=rng.randint(16, 24)))
    if kind == 1:
        return rng.choice("-_/+0aA") * rng.randint(16, 80)
    if kind == 2:
        words.append(str(rng.randint(0, 99_999)))
    words = [w.capitalize() for w in words] if kind in (3, 4) else [w.upper() for w in words] if kind == 5 else words
    name = ("" if kind in (3, 6, 7) else rng.choice("_-/")).join(words)
    name = name.capitalize() if kind == 7 else name
    return name if len(name) >= 16 else name + "_" + _plain_name(rng)


def _identifier(rng: random.Random) -> str:
    """Harmless though random: a digest, a UUID, or digits in groups after a short name."""
    digits = lambda k: "".join(rng.choices("0123456789abcdef", k=k))
    kind = rng.randrange(4)
    if kind == 0:
        return "-".join(map(digits, (8, 4, 4, 4, 12)))
    if kind == 1:
        groups = ["".join(rng.choices(_DIGITS, k=rng.randint(1, 6))) for _ in range(rng.randint(4, 6))]
        return "-".join([rng.choice(("ISBN", "ISSN", "RFC", "No")), *groups, "0000"])
    return digits(rng.choice((32, 40, 40, 64, 64)))


def example_findings(n: int = EXAMPLES) -> list[tuple[float, ...]]:
    """Labelled findings that are right by construction: ``n`` random keys (1), and ``n`` plain
    names and ``n`` identifiers (0), as (label, *FEATURES).  Keys and names stand in the same
    surroundings, from assignments to running text, so there only what a string is made of
    decides.  Identifiers stand where texts refer to them; those with a form of their own also
    stand in running text."""
    rng, rows = random.Random(7), []
    for label, make, surroundings in (
        (1.0, _random_key, _SURROUNDINGS),
        (0.0, _plain_name, _SURROUNDINGS),
        (0.0, _identifier, _REFERENCES),
    ):
        for i in range(n):
            before, after = surroundings[i % len(surroundings)]
            around, found = " ".join(rng.choices(_WORDS, k=30)), make(rng)
            if make is _identifier and "-" in found and i % 2:
                before, after = rng.choice(_SURROUNDINGS[:2])
            start = len(around) + 1 + len(before)
            rows.append((label, *describe(f"{around} {before}{found}{after}", start, start + len(found))))
    return rows


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Finds secrets in the whole texts of documents (doc_id, text; other columns are ignored).

    The forest learns from `example_findings` and, if given, from ``labelled``: FEATURES and
    ``label`` (1 for a secret), of which at most TRAINING_ROWS are used.  Digests and random
    identifiers are made like keys: they count as secrets unless the words next to them say
    what they are.
    Returns per candidate: doc_id, start and end (code points), the features, probability and
    is_secret.  Null and empty texts have no candidates.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, start long, end long, " + ", ".join(f"{f} double" for f in FEATURES)
    found = docs.select("doc_id", "text").mapInArrow(_candidates, columns)
    training = docs.sparkSession.createDataFrame(example_findings(), ", ".join(f"{c} double" for c in ("label", *FEATURES)))
    if labelled is not None:
        known = labelled.select(F.col("label").cast("double"), *FEATURES)
        for label in (1, 0):
            training = training.union(known.where(F.col("label") == label).orderBy(F.xxhash64(*FEATURES)).limit(TRAINING_ROWS // 2))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    forest = RandomForestClassifier(featuresCol="_features", numTrees=30, maxDepth=8, seed=7, featureSubsetStrategy="0.5")
    model = forest.fit(vectors.transform(training))
    judged = model.transform(vectors.transform(found)).withColumn("probability", vector_to_array("probability")[1])
    return judged.select("doc_id", "start", "end", *FEATURES, "probability", (F.col("probability") >= 0.5).alias("is_secret"))


def redact(docs: DataFrame, secrets: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with the spans (doc_id, start, end) of ``secrets`` replaced in ``text``, and
    ``n_chars`` brought up to date if there is such a column.  Spans go to all rows with their
    doc_id, so it must tell the rows apart."""
    spans = secrets.groupBy(F.col("doc_id").alias("_id")).agg(F.sort_array(F.collect_set(F.struct("start", "end")), asc=False).alias("_spans"))
    cut = lambda text, s: F.concat(F.substring(text, F.lit(1), s["start"].cast("int")), F.lit(mark), F.substring(text, s["end"].cast("int") + 1, F.length(text)))
    joined = docs.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    out = joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.aggregate("_spans", F.col("text"), cut)))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return out.select(docs.columns)


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate in all documents, with the forest's verdict."""
    return find_secrets(documents_of(spark, folder))
