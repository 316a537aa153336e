"""Language identification by character models.

Each language gets an interpolated Kneser-Ney model of its characters: how often
a character follows the ones before it, mixed with shorter and shorter contexts,
which count in how many different surroundings a character appears. The models
share sorted arrays of hashed character sequences, so one search serves all
languages. A text is of the language whose model needs the fewest bits per
character; it is rejected if it needs far more than texts of that language do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracetick.llm.texts import ROWS_AT_A_TIME, stored

#: Characters of a sequence: one and the three before it.
ORDER = 4
#: Characters scored at a time, so that long texts need no more memory.
MAX_CHARS = 250_000
#: Distinct sequences that a task counts before it hands them on.
MAX_SEQUENCES = 2_000_000
#: The share of texts whose deviation counts as usual; a few are in another language than they say.
USUAL_SHARE = 0.9975
UNKNOWN = "und"

_FACTORS = np.random.default_rng(9).integers(1, 2**63, ORDER, dtype=np.uint64) | np.uint64(1)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def characters(text: str | None) -> np.ndarray:
    """Code points of the letters in lower case; whatever stands between them is one space."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    first = np.concatenate([[True], letter[:-1]]) if len(codes) else letter
    return np.where(letter, codes, 32)[letter | first]


def sequences(codes: np.ndarray) -> np.ndarray:
    """Each character with the three before it, newest first; spaces stand before the first one."""
    padded = np.concatenate([np.full(ORDER - 1, 32), codes])
    return np.lib.stride_tricks.sliding_window_view(padded, ORDER)[:, ::-1]


def _hashes(rows: np.ndarray) -> list[np.ndarray]:
    """For each length, the hash of as many of the newest characters."""
    out, total = [], np.zeros(len(rows), np.uint64)
    for k in range(rows.shape[1]):
        total = total + (rows[:, k].astype(np.uint64) + np.uint64(1)) * _FACTORS[k]
        out.append(total ^ (total >> np.uint64(32)))
    return out


def _search(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(table):
        return np.zeros(len(wanted), int), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return at, table[at] == wanted


@dataclass
class CharacterModels:
    """Log-probabilities of all languages, by sequences of 1 to ``ORDER`` characters.

    ``seen[k]`` has sorted hashes of ``k + 1`` characters and a row of values
    for each; ``weights[k]`` has the weight that a context of ``k`` characters
    leaves to shorter ones. ``floor`` is for characters that no language has.
    """

    languages: list[str]
    seen: list[tuple[np.ndarray, np.ndarray]]
    weights: list[tuple[np.ndarray, np.ndarray]]
    floor: np.ndarray

    def up_to(self, k: int) -> CharacterModels:
        """The models without contexts of more than ``k`` characters."""
        none = [(np.zeros(0, np.uint64), np.zeros((0, len(self.languages)), np.float32))] * (ORDER - k - 1)
        return CharacterModels(self.languages, self.seen[: k + 1] + none, self.weights[: k + 1] + none, self.floor)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The log-probability of every sequence's newest character in each language."""
        result, left = np.zeros((len(rows), len(self.languages)), np.float32), np.arange(len(rows))
        hashes, contexts = _hashes(rows), [np.zeros(len(rows), np.uint64), *_hashes(rows[:, 1:])]
        for k in reversed(range(ORDER)):
            at, known = _search(self.seen[k][0], hashes[k][left])
            result[left[known]] += self.seen[k][1][at[known]]
            left = left[~known]
            if not len(left):
                return result
            at, known = _search(self.weights[k][0], contexts[k][left])
            result[left[known]] += self.weights[k][1][at[known]]
        result[left] += self.floor
        return result


def _one_language(rows: np.ndarray, counts: np.ndarray, n_characters: int) -> CharacterModels:
    """The model of one language from its distinct sequences and how often each occurs."""
    tables = []
    for k in reversed(range(ORDER)):
        tables.append((rows, counts))
        # A shorter sequence counts once for each character before it.
        rows, counts = np.unique(rows[:, :k], axis=0, return_counts=True)
    seen, weights = [], []
    model = CharacterModels([""], seen, weights, np.array([-np.log(n_characters)], np.float32))
    for k, (rows, counts) in enumerate(reversed(tables)):
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
        context = _hashes(rows[:, 1:])[-1] if k else np.zeros(len(rows), np.uint64)
        contexts, of = np.unique(context, return_inverse=True)
        total, kinds = np.bincount(of, counts), np.bincount(of)
        weight = discount * kinds / total
        padded = np.pad(rows, ((0, 0), (0, ORDER - rows.shape[1])))
        shorter = np.full(len(rows), 1 / n_characters) if not k else np.exp(_known(seen[k - 1], _hashes(padded)[k - 1]))
        value = np.log((counts - discount) / total[of] + weight[of] * shorter)
        order = np.argsort(hashes := _hashes(rows)[-1])
        seen.append((hashes[order], value[order, None].astype(np.float32)))
        weights.append((contexts, np.log(weight)[:, None].astype(np.float32)))
    return model


def _known(table: tuple[np.ndarray, np.ndarray], hashes: np.ndarray) -> np.ndarray:
    return table[1][np.searchsorted(table[0], hashes), 0].astype(float)


def joined_models(samples: dict[str, np.ndarray]) -> CharacterModels:
    """Models of all languages, from all sequences in each one's texts."""
    return counted_models({lang: np.unique(rows, axis=0, return_counts=True) for lang, rows in samples.items()})


def counted_models(distinct: dict[str, tuple[np.ndarray, np.ndarray]]) -> CharacterModels:
    """Models of all languages, from the distinct sequences of each one and how often each occurs."""
    languages = sorted(distinct)
    n_characters = len(np.unique(np.concatenate([rows[:, 0] for rows, _ in distinct.values()]))) + 1
    models = [_one_language(*distinct[lang], n_characters) for lang in languages]
    every = np.unique(np.concatenate([rows for rows, _ in distinct.values()]), axis=0)
    seen, weights = [], []
    for k in range(ORDER):
        hashes, example = np.unique(_hashes(every)[k], return_index=True)
        seen.append((hashes, np.hstack([m.up_to(k).scores(every[example]) for m in models])))
        contexts = np.unique(np.concatenate([m.weights[k][0] for m in models]))
        table = np.zeros((len(contexts), len(models)), np.float32)
        for i, m in enumerate(models):
            at, known = _search(m.weights[k][0], contexts)
            table[known, i] = m.weights[k][1][at[known], 0]
        weights.append((contexts, table))
    return CharacterModels(languages, seen, weights, np.concatenate([m.floor for m in models]))


def cross_entropy(models: CharacterModels, texts: list[np.ndarray]) -> np.ndarray:
    """Bits per character of each text in each language; texts are given by their ``characters``."""
    out = np.zeros((len(texts), len(models.languages)))
    pending: list[tuple[int, np.ndarray]] = []

    def add() -> None:
        values = models.scores(np.concatenate([rows for _, rows in pending]))
        starts = np.cumsum([0, *(len(rows) for _, rows in pending[:-1])])
        np.add.at(out, [i for i, _ in pending], np.add.reduceat(values, starts, dtype=float))
        pending.clear()

    size = 0
    for i, codes in enumerate(texts):
        rows = sequences(codes)
        for k in range(0, len(rows), MAX_CHARS):
            pending.append((i, rows[k : k + MAX_CHARS]))
            size += len(pending[-1][1])
            if size >= MAX_CHARS:
                add()
                size = 0
    if pending:
        add()
    return -out / np.log(2) / np.array([max(len(t), 1) for t in texts])[:, None]


@dataclass
class LanguageIdentifier:
    """``sharpness`` turns differences in bits into shares; ``usual`` and ``spread`` are a language's bits
    per character and how much they vary for a text of one character; ``limit`` is the largest deviation that isn't rejected."""

    models: CharacterModels
    sharpness: float
    usual: np.ndarray
    spread: np.ndarray
    limit: float


def _sequence_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of ``text, lang, held``, how often each sequence occurs in a language: in texts not held back, and in all."""
    found: dict[str, tuple[np.ndarray, ...]] = {}
    pending: dict[str, list[tuple[np.ndarray, bool]]] = {}

    def add(lang: str) -> None:
        parts = pending.pop(lang)
        rows = np.concatenate([rows for rows, _ in parts])
        taught = np.repeat([not held for _, held in parts], [len(rows) for rows, _ in parts])
        counts = np.stack([taught, np.ones(len(rows), int)], 1)
        if lang in found:
            rows, counts = np.concatenate([found[lang][0], rows]), np.concatenate([found[lang][1], counts])
        _, first, of = np.unique(_hashes(rows)[-1], return_index=True, return_inverse=True)
        found[lang] = rows[first], np.stack([np.bincount(of, c) for c in counts.T], 1).astype(int)

    def counted() -> Iterator[pa.RecordBatch]:
        for lang in list(pending):
            add(lang)
        for lang, (rows, counts) in found.items():
            newest, oldest = (rows[:, k].astype(np.int64) << 32 | rows[:, k + 1] for k in (0, 2))
            columns = [pa.array([lang] * len(rows), pa.string()), *map(pa.array, (newest, oldest, counts[:, 0], counts[:, 1]))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "newest", "oldest", "taught", "whole"])
        found.clear()

    sizes: dict[str, int] = {}
    for batch in batches:
        for text, lang, held in zip(*batch.columns):
            codes, lang = characters(text.as_py()), lang.as_py()
            if not (codes != 32).any():
                continue
            rows = sequences(codes)
            for k in range(0, len(rows), MAX_CHARS):
                pending.setdefault(lang, []).append((rows[k : k + MAX_CHARS], held.as_py()))
                sizes[lang] = sizes.get(lang, 0) + len(pending[lang][-1][0])
                if sizes[lang] >= MAX_CHARS:
                    add(lang)
                    sizes[lang] = 0
        if sum(len(rows) for rows, _ in found.values()) > MAX_SEQUENCES:
            yield from counted()
            sizes.clear()
    yield from counted()


def _calibration(texts: DataFrame, models: CharacterModels) -> tuple[float, np.ndarray, np.ndarray, float]:
    """``sharpness, usual, spread, limit`` of a ``LanguageIdentifier``, from all of the texts."""
    tried = [2.0**k for k in range(-2, 8)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, ROWS_AT_A_TIME):
                batch = whole.slice(k, ROWS_AT_A_TIME)
                spoken = [(models.languages.index(lang.as_py()), codes) for text, lang in zip(batch.column(0), batch.column(1))
                          if ((codes := characters(text.as_py())) != 32).any()]
                if not spoken:
                    continue
                truth, every = np.array([i for i, _ in spoken]), np.arange(len(spoken))
                bits = cross_entropy(models, [codes for _, codes in spoken])
                loss = np.stack([-np.log(np.maximum(_shares(bits, s)[every, truth], 1e-9)) for s in tried], 1)
                columns = [pa.array(truth), pa.array(bits[every, truth]), pa.array(np.sqrt([len(codes) for _, codes in spoken])), pa.array(loss.tolist())]
                yield pa.RecordBatch.from_arrays(columns, ["truth", "own", "root", "loss"])

    scored = stored(texts.select("text", "lang").mapInArrow(run, "truth long, own double, root double, loss array<double>"), "language-bits")
    losses = scored.agg(*[F.sum(F.col("loss")[i]) for i in range(len(tried))]).first()
    sharpness = tried[int(np.argmin(losses))]
    usual = np.full(len(models.languages), scored.agg(F.avg("own")).first()[0])
    for r in scored.groupBy("truth").agg((F.sum(F.col("own") * F.col("root")) / F.sum("root")).alias("usual")).collect():
        usual[r["truth"]] = r["usual"]
    deviation = (F.col("own") - F.array(*[F.lit(float(u)) for u in usual])[F.col("truth")]) * F.col("root")
    varied = F.stddev_pop(deviation).alias("spread")
    spread = np.full(len(usual), max(scored.agg(varied).first()[0], 0.5))
    for r in scored.groupBy("truth").agg(varied).collect():
        spread[r["truth"]] = max(r["spread"], 0.5)
    far = deviation / F.array(*[F.lit(float(s)) for s in spread])[F.col("truth")]
    return sharpness, usual, spread, 1.5 * max(scored.agg(F.percentile_approx(far, USUAL_SHARE)).first()[0], 4.0)


def fit_languages(learn: DataFrame) -> LanguageIdentifier | None:
    """Learn from the whole ``text`` of every row with a ``lang``.

    A quarter of the rows, by a hash of ``doc_id``, is first held back from the
    models to calibrate them; the final models count all rows. Rows without a
    language or without letters teach nothing; None if no row does. Counts are
    summed on the executors. Only distinct sequences of four characters come
    to the driver, and their number levels off as texts are added.
    """
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    learn = learn.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang", held.alias("held"))
    counts = learn.mapInArrow(_sequence_counts, "lang string, newest long, oldest long, taught long, whole long")
    table = counts.groupBy("lang", "newest", "oldest").agg(F.sum("taught").alias("taught"), F.sum("whole").alias("whole")).toArrow()
    if not table.num_rows:
        return None
    newest, oldest, taught, whole = (table[c].to_numpy() for c in ("newest", "oldest", "taught", "whole"))
    rows = np.stack([newest >> 32, newest & 0xFFFFFFFF, oldest >> 32, oldest & 0xFFFFFFFF], 1)
    names = table["lang"].combine_chunks().dictionary_encode()
    of = {lang: names.indices.to_numpy() == i for i, lang in enumerate(names.dictionary.to_pylist())}
    every = {lang: (rows[at], whole[at]) for lang, at in of.items()}
    models = counted_models(every)
    without_held = {lang: (rows[at & (taught > 0)], taught[at & (taught > 0)]) for lang, at in of.items()}
    without_held = {lang: found if len(found[0]) else every[lang] for lang, found in without_held.items()}
    texts = learn.where("held") if taught.sum() < whole.sum() else learn
    return LanguageIdentifier(models, *_calibration(texts, counted_models(without_held)))


def _shares(bits: np.ndarray, sharpness: float) -> np.ndarray:
    x = np.exp(-sharpness * (bits - bits.min(1, keepdims=True)))
    return x / x.sum(1, keepdims=True)


def predicted_languages(docs: DataFrame, fitted: LanguageIdentifier | None) -> DataFrame:
    """``doc_id, lang_pred, score, bits, rejected`` of every whole text.

    ``lang_pred`` is the language that needs the fewest ``bits`` per character
    (of equals, the first by name), and ``score`` its share against the others.
    ``rejected`` texts need far more bits than texts of that language do.
    NULL and texts without letters, and all texts if nothing was learned, are
    ``und`` with score 0. Equal texts get equal rows.
    """
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL("lang_pred string, score double, bits double, rejected boolean")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(schema)
        for whole in batches:
            for k in range(0, whole.num_rows, ROWS_AT_A_TIME):
                batch = whole.slice(k, ROWS_AT_A_TIME)
                codes = [characters(t.as_py()) for t in batch.column(1)]
                found: list[tuple] = [(UNKNOWN, 0.0, None, True)] * len(codes)
                spoken = [i for i, c in enumerate(codes) if fitted and (c != 32).any()]
                if spoken:
                    bits = cross_entropy(fitted.models, [codes[i] for i in spoken])
                    shares = _shares(bits, fitted.sharpness)
                    for i, of, share in zip(spoken, bits, shares):
                        best = int(of.argmin())
                        far = (of[best] - fitted.usual[best]) * len(codes[i]) ** 0.5 / fitted.spread[best]
                        found[i] = (fitted.models.languages[best], float(share[best]), float(of[best]), bool(far > fitted.limit))
                columns = [pa.array(c, types.field(n + 1).type) for n, c in enumerate(zip(*found))]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema=types)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
