"""Language identification by the nearest centroid of character n-gram vectors.

A text's vector counts its lower-case byte trigrams around letters, hashed to `DIMENSIONS` places,
weighted by inverse document frequency and scaled to length one. Each language has several
centroids, clustered from labelled texts, as plain prose and other kinds of text differ; clusters of
wrongly labelled texts are left out. A text gets
the language of the centroid with the greatest cosine.

A text is rejected as being in none of the languages when that cosine is too small for its number of
trigrams, as short texts of any language are less like their centroid than long ones. The least cosines
are found by cutting labelled texts to `CUTS` characters and comparing them with centroids of other
texts: `REJECT_SHARE` times the cosine that a share of `REACHED_BY` of a language's texts reach. A text in
an unknown language that is much like a known one is not told apart in this way.

The model is fitted on about `SAMPLE_DOCUMENTS` labelled texts per language, chosen by a hash of their
text; every text is then scored whole. Defined results: texts that are null or have no letter get
`UNDETERMINED`, score 0, and are rejected; so do all texts if nothing is labelled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from svodka.llm.words import utf8_buffer

UNDETERMINED = "und"
DIMENSIONS = 1 << 13
CENTROIDS = 3
SAMPLE_DOCUMENTS = 300
CUTS = (10, 40, 160, 640, 2560)
REACHED_BY = 0.75
REJECT_SHARE = 0.33
BLOCK_TEXTS = 64
BLOCK_BYTES = 1 << 20

_RANDOM = np.random.default_rng(11)
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True
_CODES = [np.where(_LETTER, codes, codes[0]) for codes in _RANDOM.integers(0, 2**32, (3, 256), dtype=np.uint32)]

RESULT = T.StructType([T.StructField("language", T.StringType()), T.StructField("score", T.DoubleType()),
                       T.StructField("rejected", T.BooleanType())])


def trigram_counts(texts: pa.Array):
    """Blocks of rows of trigram counts, in the order of the texts."""
    padded = pc.binary_join_element_wise("", pc.utf8_lower(texts.fill_null("")), "", " ")
    data, offsets = utf8_buffer(padded)
    start = 0
    while start < len(texts):
        end = min(start + BLOCK_TEXTS, len(texts))
        counts = np.zeros((end - start) * DIMENSIONS, np.float32)
        for begin in range(offsets[start], offsets[end], BLOCK_BYTES):
            part = data[begin:min(begin + BLOCK_BYTES + 2, offsets[end])]
            places = (_CODES[0][part[:-2]] + _CODES[1][part[1:-1]] + _CODES[2][part[2:]]) >> np.uint32(32 - 13)
            centred = np.flatnonzero(_LETTER[part[1:-1]])
            rows = np.searchsorted(offsets[start:end + 1], centred + begin + 1, "right") - 1
            counts += np.bincount(rows * DIMENSIONS + places[centred], minlength=len(counts)).astype(np.float32)
        yield counts.reshape(-1, DIMENSIONS)
        start = end


def _scaled(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class Model:
    """Centroids, one a row, with their languages; `least` has for each language numbers of trigrams, as
    logarithms, and the least cosines that texts of so many need."""
    languages: np.ndarray
    centroids: np.ndarray
    rarity: np.ndarray
    least: dict[str, tuple[list[float], list[float]]]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The language of each text's nearest centroid, the cosine with it and the number of trigrams."""
        nearest, cosines, sizes = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0)]
        for counts in trigram_counts(texts):
            near = _scaled(counts * self.rarity) @ self.centroids.T
            nearest.append(near.argmax(1))
            cosines.append(near.max(1))
            sizes.append(counts.sum(1))
        return self.languages[np.concatenate(nearest)], np.clip(np.concatenate(cosines), 0, 1), np.concatenate(sizes)

    def rejected(self, languages: np.ndarray, cosines: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        least = np.zeros(len(cosines))
        for language in set(languages):
            own = languages == language
            least[own] = np.interp(np.log(np.maximum(sizes[own], 1)), *self.least[language])
        return cosines < least


def cluster(vectors: np.ndarray, k: int = CENTROIDS, rounds: int = 12) -> np.ndarray:
    """Spherical k-means, started from vectors far from each other."""
    centres = _scaled(vectors.mean(0, keepdims=True))
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(1)
        centres = np.vstack([_scaled(vectors[nearest == i].mean(0, keepdims=True)) if (nearest == i).any() else centres[i]
                             for i in range(len(centres))])
    return centres


@F.arrow_udf(T.BinaryType())
def _counts(texts: pa.Array) -> pa.Array:
    return pa.array((row.tobytes() for rows in trigram_counts(texts) for row in rows), pa.binary())


def _centroids(vectors: np.ndarray, languages: np.ndarray, rarity: np.ndarray) -> Model:
    """A model that has no least cosines yet."""
    known = sorted(set(languages))
    means = _scaled(np.vstack([vectors[languages == language].mean(0) for language in known]))
    names, centroids = [], []
    for i, language in enumerate(known):
        centres = cluster(vectors[languages == language])
        # a cluster nearer to another language holds texts with a wrong label
        centres = centres[(centres @ means.T).argmax(1) == i] if len(known) > 1 else centres
        names += [str(language)] * len(centres)
        centroids.append(centres)
    return Model(np.array(names, object), np.vstack(centroids), rarity, {})


def _least_cosines(model: Model, vectors: np.ndarray, languages: np.ndarray, starts: list[str]) -> dict[str, tuple[list[float], list[float]]]:
    """The least cosines of each language; every text is compared with centroids of the other half of the texts."""
    half = np.zeros(len(languages), bool)
    for language in set(languages):
        half[np.flatnonzero(languages == language)[::2]] = True
    others = [(part, _centroids(vectors[~part], languages[~part], model.rarity)) for part in (half, ~half) if part.any() and not part.all()]
    found = {language: ([], []) for language in model.languages}
    for cut in CUTS:
        scored = []
        for part, other in others or [(np.ones(len(languages), bool), model)]:
            texts = [starts[i][:cut] for i in np.flatnonzero(part & np.isin(languages, other.languages)) if len(starts[i]) >= cut]
            scored.append(other.predict(pa.array(texts, pa.string())))
        names, cosines, sizes = (np.concatenate(x) for x in zip(*scored, strict=True))
        for language, (places, least) in found.items():
            own = names == language if (names == language).any() else np.ones(len(names), bool)
            if own.any():
                places.append(max([float(np.log(max(np.median(sizes[own]), 1))), *places[-1:]]))
                least.append(max([REJECT_SHARE * float(np.quantile(cosines[own], 1 - REACHED_BY)), *least[-1:]]))
    return {language: (places or [0.0], least or [0.0]) for language, (places, least) in found.items()}


def fit(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> Model | None:
    """A model of the languages in `labelled`; rows without text or language are left out."""
    rows = (labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("language"))
            .where(F.col("text").rlike(r"\p{L}") & F.col("language").isNotNull()))
    shares = {r["language"]: SAMPLE_DOCUMENTS / r["count"] for r in rows.groupBy("language").count().collect()}
    if not shares:
        return None
    share = F.create_map(*[F.lit(x) for item in shares.items() for x in item])[F.col("language")]
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(2**53)
    sample = rows.where(draw < share).dropDuplicates(["language", "text"])\
        .select("language", _counts("text").alias("counts"), F.substring("text", 1, CUTS[-1]).alias("start")).collect()
    languages = np.array([r["language"] for r in sample])
    counts = np.vstack([np.frombuffer(r["counts"], np.float32) for r in sample])
    rarity = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1).astype(np.float32)
    vectors = _scaled(counts * rarity)
    model = _centroids(vectors, languages, rarity)
    model.least = _least_cosines(model, vectors, languages, [r["start"] for r in sample])
    return model


def identify(text: Column | str, model: Model | None) -> Column:
    """`language`, `score` (the cosine) and `rejected` of a text column."""
    none = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    if model is None:
        return none

    @F.arrow_udf(RESULT)
    def nearest_language(texts: pa.Array) -> pa.Array:
        languages, cosines, sizes = model.predict(texts)
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(cosines, pa.float64()),
                                           pa.array(model.rejected(languages, cosines, sizes))], ["language", "score", "rejected"])

    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(r"\p{L}"), nearest_language(text)).otherwise(none)


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a quarter of them, by id, is held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify("text", model).alias("found")) \
        .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.rejected")
