"""Toxicity of texts, with disguised words restored first.

Words may be disguised: ``1d10t``, ``s t u p i d``, ``i.d.i.o.t``, ``looooser``.  A noisy-channel decoder restores them: each
written character could stand for several letters, separators could be noise and
long repetitions could be one letter or two.  A Viterbi search picks the path through
this lattice that a character language model of ordinary text finds likeliest.  The
restored text is then scored by the toxic words in it.

Toxic words and word beginnings are learned from labelled texts as a list of rules: the one that
explains most toxic texts comes first, then the one that explains most of the rest, so
words that merely stand beside toxic ones are not taken.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.texts import map_texts, slices
from kestrel.operators.relational import likely_matches
from kestrel.sources.tables import read_table

#: A word must mark at least so many toxic texts, and so large a share of all that hold it.
MIN_TEXTS, MIN_SHARE = 3, 0.9
#: A clean text that a rule would mark counts against so many toxic ones that it explains.
WRONG_COST = 3
#: Letters that a character may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c",
}
CHANGE_COST, MARK = 1.0, 26
LETTERS = re.compile(r"[^\W\d_]+")
#: What stands between such words, for whole columns.
GAPS = r"[^\pL\p{Nl}\p{No}]+"
#: Signs and digits that may stand for letters.
SIGNS = "0-9@$!|+("
#: Candidates: letters mixed with look-alikes, single letters with one separator between them, letters three times in a row.
#: (RE2 for the whole column, then Python for the texts that match; RE2 must find every text in which Python finds a word.)
SPACED = r"(?:^|[^\pL\d])[A-Za-z0-9@$!|](?:[ ._*-][A-Za-z0-9@$!|]){3,}(?:[^\pL\d]|$)"
MIXED = rf"[A-Za-z]\S*[{SIGNS}]|[{SIGNS}]\S*[A-Za-z]"
LONG = "(?i)" + "|".join(f"{c}{c}{c}" for c in "abcdefghijklmnopqrstuvwxyz")
SPACED_WORD = re.compile(r"(?<![^\W_])[A-Za-z0-9@$!|](?:([ ._*-])[A-Za-z0-9@$!|])(?:\1[A-Za-z0-9@$!|]){2,}(?![^\W_])")
#: Three letters in a row stand for any more of them.
REPEATED = re.compile(r"(.)\1{3,}", re.I | re.S)
DISGUISED_WORD = re.compile(rf"(?<!\S)[\"'(]?(?=\S*[A-Za-z])(?=\S*(?:[{SIGNS}]|([A-Za-z])\1\1))([A-Za-z{SIGNS}*._-]{{3,}})", re.I)


def letter_counts(words: Iterable[tuple[str, int]]) -> np.ndarray:
    """How often a letter comes after two others in words with their counts; 26 stands for a word's edge."""
    counts = np.zeros((27, 27, 27))
    for word, n in words:
        codes = [MARK, MARK, *(ord(c) - 97 for c in word if "a" <= c <= "z"), MARK]
        for a, b, c in zip(codes, codes[1:], codes[2:]):
            counts[a, b, c] += n
    return counts


def character_model(words: Counter, more: np.ndarray | float = 0.0) -> np.ndarray:
    """Log probabilities of a letter after two others, from word counts and `more` letter counts."""
    counts = 0.01 + letter_counts(words.items()) + more
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(written: str, model: np.ndarray) -> str:
    """The likeliest word behind a disguised one; a spaced-out run may hold several words, with a space between them."""
    spaced = SPACED_WORD.fullmatch(written) is not None
    # Each path ends in its last two letters and holds its score and its text, as (text before, letters added).
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(MARK, MARK): (0.0, None)}
    runs = [(m[0][0].lower(), len(m[0])) for m in re.finditer(r"(.)\1*", re.sub(r"[ ._*-]", "", written), re.S | re.I)]
    for char, length in runs:
        options = [(c, 0.0) for c in char if "a" <= c <= "z"] + [(c, CHANGE_COST) for c in LOOKALIKES.get(char, "")]
        if char in "!|+(":
            options.append(("", CHANGE_COST))
        if not options:
            continue
        if spaced:
            ended = [(score + model[a, b, MARK], text) for (a, b), (score, text) in paths.items() if b != MARK]
            if ended:
                score, text = max(ended, key=lambda path: path[0])
                paths[MARK, MARK] = max((score, (text, " ")), paths.get((MARK, MARK), (-np.inf, None)), key=lambda path: path[0])
        step: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for letter, cost in options:
            pieces = [(times, letter * times) for times in {1, min(length, 2)}]
            if spaced and letter and length > 1:
                pieces.append((2, f"{letter} {letter}"))
            for times, piece in pieces:
                dropped = CHANGE_COST * (times != length)
                for (a, b), (score, text) in paths.items():
                    score -= cost + dropped
                    for c in piece:
                        code = MARK if c == " " else ord(c) - 97
                        score += model[a, b, code]
                        a, b = (MARK if c == " " else b), code
                    if (a, b) not in step or score > step[a, b][0]:
                        step[a, b] = score, (text, piece)
        paths = step
    text = max(((score + model[a, b, MARK], text) for (a, b), (score, text) in paths.items()), key=lambda path: path[0])[1]
    letters = []
    while text:
        text, piece = text
        letters.append(piece)
    return "".join(reversed(letters))


def forms(word: str) -> list[str]:
    """What a rule can name: the whole word, marked by a space after it, and its beginnings of 4 letters or more."""
    return [word + " ", *(word[:n] for n in range(4, min(len(word), 12)))]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]


def _text_forms(column: pa.Array, wanted: set[str] | None = None) -> tuple[dict[str, int], np.ndarray, np.ndarray, dict[str, int]]:
    """The forms in a column of texts with their numbers, text and form number of each pair of them, and how often each word is used.

    With `wanted` other forms are left out.
    """
    parts = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(column, "")), GAPS)
    coded = parts.flatten().dictionary_encode()
    words, word = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(column)), pc.list_value_length(parts).to_numpy())
    text, own = np.divmod(_distinct(text * max(len(words), 1) + word), max(len(words), 1))
    # Each word's forms are found once and then given to all texts that hold the word.
    places: dict[str, int] = {}
    found = [[places.setdefault(f, len(places)) for f in forms(w) if wanted is None or f in wanted] if w else [] for w in words]
    size = np.array([len(f) for f in found], np.int64)
    flat, first, times = np.array([i for f in found for i in f], np.int64), np.cumsum(size) - size, size[own]
    at = np.repeat(first[own] - (np.cumsum(times) - times), times) + np.arange(times.sum())
    text, form = np.divmod(_distinct(np.repeat(text, times) * max(len(places), 1) + flat[at]), max(len(places), 1))
    return places, text, form, dict(zip(words, np.bincount(word, minlength=len(words)).tolist()))


def _count_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Forms with the number of toxic and of clean texts that hold them and, for whole words, how often they are used."""
    for batch in slices(batches):
        places, text, form, used = _text_forms(batch.column("text"))
        toxic = batch.column("label").to_numpy()[text] == 1
        held = [pa.array(np.bincount(form[rows], minlength=len(places))) for rows in (toxic, ~toxic)]
        times = [used[f[:-1]] if f[-1] == " " else 0 for f in places]
        yield pa.RecordBatch.from_arrays([pa.array(places, pa.string()), *held, pa.array(times, pa.int64())], ["form", "toxic", "clean", "used"])


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of three letters in a row over a partition of words, by their place in the character model."""
    total = np.zeros(27**3)
    for batch in batches:
        total += letter_counts(zip(batch.column("form").to_pylist(), batch.column("used").to_pylist())).ravel()
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["place", "used"])


def _held_forms(wanted: set[str]):
    """Arrow function: which of the wanted forms the texts hold together, and how many texts hold just these."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in slices(batches):
            places, text, form, _ = _text_forms(batch.column("text"), wanted)
            names, held = list(places), [[] for _ in range(batch.num_rows)]
            for i, f in zip(text.tolist(), form.tolist()):
                held[i].append(names[f])
            found.update((label, tuple(sorted(own))) for label, own in zip(batch.column("label").to_pylist(), held))
        yield pa.RecordBatch.from_arrays(
            [pa.array([label for label, _ in found], pa.int32()), pa.array([held for _, held in found], pa.list_(pa.string())), pa.array(found.values(), pa.int64())],
            ["label", "forms", "texts"])

    return run


def telling_forms(vocabulary: DataFrame, toxic: int, clean: int) -> dict[str, tuple[int, int, float]]:
    """Forms that hardly any clean text holds: in how many toxic texts they are, in how many clean ones, and the chance that a text with one is toxic.

    `toxic` and `clean` are the numbers of texts.  Both labels weigh the same, however rare one is.  So many forms are looked at that some
    stand in toxic texts only by chance; those that are no rarer than one in all forms are left out.
    """
    t, c, every = F.col("toxic"), F.col("clean"), F.col("toxic") + F.col("clean")
    surprise = t * F.log(t * (toxic + clean) / (every * toxic)) + F.when(c > 0, c * F.log(c * (toxic + clean) / (every * max(clean, 1)))).otherwise(0)
    weighed = c * (toxic / max(clean, 1))
    found = vocabulary.where((t >= MIN_TEXTS) & (t >= MIN_SHARE * (t + weighed)) & (surprise > float(np.log(max(vocabulary.where(every >= MIN_TEXTS).count(), 1)))))
    return {r.form: (r.toxic, r.clean, (r.toxic + 1) / (r.toxic + r.weighed + 1.5)) for r in found.select("form", "toxic", "clean", weighed.alias("weighed")).collect()}


def toxic_forms(held: DataFrame, telling: dict[str, tuple[int, int, float]]) -> dict[str, float]:
    """The list of rules: words and word beginnings, each with the chance that a text with it is toxic.

    `held` has label, forms and texts, the number of texts that hold these telling forms and no others.
    """
    rules: dict[str, float] = {}
    while len(rules) < len(telling):
        left = without(held, rules).where("label = 1").select(F.explode("forms").alias("form"), "texts").groupBy("form").agg(F.sum("texts").alias("texts"))
        counts = {r.form: r.texts for r in left.collect()}
        if not counts:
            break
        gain = {f: n - WRONG_COST * telling[f][1] for f, n in counts.items()}
        best = max(gain, key=lambda f: (gain[f], telling[f][0], telling[f][2], f[-1] == " ", len(f), f))
        if gain[best] < 2:
            break
        rules[best] = telling[best][2]
    return rules


def without(held: DataFrame, rules: dict[str, float]) -> DataFrame:
    """The rows of `held` that no rule marks."""
    return held.where(~F.arrays_overlap("forms", F.array(*map(F.lit, rules)).cast("array<string>")))


def fit(labelled: DataFrame) -> tuple[dict[str, float], np.ndarray, float]:
    """Toxic forms, character model and the chance of toxicity without any of the words, from all rows of `labelled` (text, label 0 or 1)."""
    rows = labelled.where("label IN (0, 1)").select(F.col("text").cast("string").alias("text"), F.col("label").cast("int").alias("label")).checkpoint()
    texts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, clean = texts.get(1, 0), texts.get(0, 0)
    vocabulary = map_texts(rows, _count_forms, "form string, toxic long, clean long, used long").groupBy("form").agg(
        *[F.sum(c).alias(c) for c in ("toxic", "clean", "used")]).checkpoint()
    telling = telling_forms(vocabulary, toxic, clean) if toxic else {}
    held = map_texts(rows, _held_forms(set(telling)), "label int, forms array<string>, texts long").groupBy("label", "forms").agg(F.sum("texts").alias("texts")).checkpoint()
    rules = toxic_forms(held, telling)
    unmarked = {r.label: r.texts for r in without(held, rules).groupBy("label").agg(F.sum("texts").alias("texts")).collect()}
    missed, passed = unmarked.get(1, 0), unmarked.get(0, 0) * max(toxic, 1) / max(clean, 1)

    letters = np.zeros(27**3)
    for place, used in vocabulary.where("used > 0").mapInArrow(_count_letters, "place long, used double").groupBy("place").agg(F.sum("used")).collect():
        letters[place] = used
    # The model must know the words that it is to restore as well as common ones.
    common = vocabulary.agg(F.max("used")).first()[0] or 1
    return rules, character_model(Counter({f.strip(): common for f in rules}), letters.reshape(27, 27, 27)), (missed + 0.1) / (missed + passed + 1)


def _score(rules: dict[str, float], model: np.ndarray, otherwise: float):
    """Arrow function: texts to scores and the toxic words found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = "(?i)" + "|".join(re.escape(f.strip()) for f in rules)
        restored: dict[str, str] = {}

        def revealed(written: str) -> str:
            written = REPEATED.sub(r"\1\1\1", written)
            if len(written) > 60:
                return restore(written, model)
            if written not in restored:
                if len(restored) > 200_000:
                    restored.clear()
                restored[written] = restore(written, model)
            return restored[written]

        for batch in slices(batches):
            text = pc.fill_null(batch.column("text"), "")
            plain = pc.match_substring_regex(text, named) if rules else pa.array(np.zeros(len(text), bool))
            hidden = [pc.match_substring_regex(text, p) for p in (SPACED, MIXED, LONG)]
            look = plain.to_numpy(zero_copy_only=False) | np.any([h.to_numpy(zero_copy_only=False) for h in hidden], axis=0)
            score = np.full(len(text), otherwise)
            found: list[list[str]] = [[] for _ in range(len(text))]
            for i in np.flatnonzero(look):
                whole = text[i].as_py()
                words = set(LETTERS.findall(whole.lower()))
                for pattern in (SPACED_WORD, DISGUISED_WORD):
                    words |= {w for m in pattern.finditer(whole) for w in revealed(m[0].strip("\"'")).split()}
                seen = {f: w for w in words for f in forms(w) if f in rules}
                if seen:
                    found[i] = sorted(set(seen.values()))
                    score[i] = 1 - np.prod([1 - rules[f] for f in seen])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array(found, pa.list_(pa.string()))], ["doc_id", "score", "toxic_words"])

    return run


def toxicity_scores(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, score from 0 to 1 (higher: toxic is likelier) and toxic_words, the restored words found.

    `labelled` has doc_id, text and label (1: toxic).  Null and blank texts, and texts without a toxic word, get the
    chance that such a text is toxic if both labels are as frequent; without labelled rows that is 0.1.  Other columns are not read.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_texts(rows, _score(*fit(labelled)), "doc_id long, score double, toxic_words array<string>")


def run_toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, with a third of them held out from learning."""
    documents = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    marked = read_table(spark, root, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label")).distinct()
    # Only texts that have a label are shuffled.  Labels grow with the texts, so the join doesn't rely on broadcasting them.
    labelled = likely_matches(documents.select("doc_id", "text"), marked, "doc_id").join(marked.hint("merge"), "doc_id")
    return toxicity_scores(documents, labelled).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "toxic_words")
