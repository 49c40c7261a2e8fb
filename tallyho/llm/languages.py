"""Language of documents, decided by family first.

A text is the relative frequency of its byte trigrams, hashed into a fixed number
of places. A linear support vector machine per family decides which family it
belongs to. Within the family, one machine per pair of languages decides between
them, and the language that wins most pairs is the answer.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.llm.common import fold, read

# The model's bounds: labelled texts that it learns from, over all languages, and places for trigrams.
MOST_EXAMPLES = 2_000
PLACES = 4_096
UNDETERMINED = "und"
# Language families by ISO 639-1 code. A language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af",
    "romance": "fr es pt it ro ca gl",
    "slavic": "ru uk be pl cs sk bg sr hr sl mk",
    "turkic": "tr az kk uz ky",
    "indo-aryan": "hi ur bn mr gu pa ne",
}
FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def trigrams(text: str) -> np.ndarray:
    """Square roots of the shares of a whole text's byte trigrams: a vector of length one."""
    data = np.frombuffer(f" {text} ".lower().encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    codes = (data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]) * np.uint32(0x9E3779B1) >> np.uint32(20)
    return np.sqrt(np.bincount(codes, minlength=PLACES) / max(len(codes), 1))


def fit_svm(rows: np.ndarray, positive: np.ndarray, steps: int = 100, penalty: float = 1e-3) -> np.ndarray:
    """Weights, with the bias last, of a linear machine with squared hinge loss.

    Both classes weigh the same, however many rows they have.
    """
    signs = np.where(positive, 1, -1).astype(rows.dtype)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(rows.dtype)
    data = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    weights = ahead = np.zeros(data.shape[1], rows.dtype)
    for step in range(steps):  # accelerated gradient descent; a row's squared length is 2
        short = np.maximum(0, 1 - signs * (data @ ahead))
        new = ahead - (penalty * ahead - 2 * data.T @ (share * signs * short)) / (4 + penalty)
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights


class LanguageTree:
    """Machines for the families, and for each pair of languages within one."""

    def __init__(self, rows: np.ndarray, languages: np.ndarray):
        family = np.array([FAMILY.get(code, code) for code in languages])
        self.families = sorted(set(family))
        self.members = {f: sorted(set(languages[family == f])) for f in self.families}
        self.by_family = np.stack([fit_svm(rows, family == f) for f in self.families], axis=1)
        self.pairs = {}
        for members in self.members.values():
            for a, b in combinations(members, 2):
                here = (languages == a) | (languages == b)
                self.pairs[a, b] = fit_svm(rows[here], languages[here] == a)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and the confidence in it, from 0 to 1."""
        if not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        found = trigrams(text)
        margins = found @ self.by_family[:-1] + self.by_family[-1]
        chances = 1 / (1 + np.exp(-4 * margins))
        best = int(np.argmax(margins))
        members = self.members[self.families[best]]
        wins = dict.fromkeys(members, 0.0)
        for a, b in combinations(members, 2):
            chance = 1 / (1 + np.exp(-4 * (found @ self.pairs[a, b][:-1] + self.pairs[a, b][-1])))
            wins[a] += chance
            wins[b] += 1 - chance
        language = max(members, key=lambda code: wins[code])
        return language, float(chances[best] * (wins[language] / (len(members) - 1) if len(members) > 1 else 1))


def identify_languages(documents: DataFrame, training: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       language_column: str = "lang") -> DataFrame:
    """Predict the language of every text of ``documents``, learning from the labelled texts of ``training``.

    Returns one row per input row: the id, ``lang_pred`` and ``score``. At most
    ``MOST_EXAMPLES`` texts, as many of each language and chosen by a hash, make up the
    model. ``und`` stands for texts that are null or have no letter, and for all texts
    when nothing was labelled. Other columns are ignored, and an empty table gives no rows.
    """
    labelled = (training.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang"))
                .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")))
    kinds = labelled.select("lang").distinct().count()
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    chosen = labelled.select("id", "lang").withColumn("turn", turn).where(F.col("turn") <= max(MOST_EXAMPLES // max(kinds, 1), 1)).select("id")

    def features(batches):
        for rows in batches:
            yield pd.DataFrame({"lang": rows["lang"], "row": [trigrams(t).astype("<f4").tobytes() for t in rows["text"]]})

    examples = labelled.join(F.broadcast(chosen), "id", "left_semi").select("lang", "text").mapInPandas(features, "lang string, row binary").toPandas()
    tree = None
    if len(examples):
        tree = LanguageTree(np.frombuffer(b"".join(examples["row"]), "<f4").reshape(-1, PLACES), examples["lang"].to_numpy(str))
    shared = documents.sparkSession.sparkContext.broadcast(tree)

    def predict(batches):
        tree = shared.value
        for rows in batches:
            found = [tree.predict(text) if tree else (UNDETERMINED, 0.0) for text in rows["text"]]
            yield pd.DataFrame({id_column: rows["id"], "lang_pred": [code for code, _ in found], "score": [score for _, score in found]})

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInPandas(predict, f"`{id_column}` long, lang_pred string, score double")


def languages_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Languages of all documents, learnt from three quarters of them."""
    documents = read(spark, base_dir, "documents", "doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    found = identify_languages(documents, documents.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
