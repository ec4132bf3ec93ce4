"""From story text to cleaned documents.

Names may hold blanks, so masking works on whole texts.  No later step looks
across a blank: texts are cut at blanks, and each *distinct* piece is
normalised, tokenised, tagged, lemmatised and stemmed once.  These pieces grow with
the vocabulary, not with the corpus.  They are sent to all tasks, which put
each text's stems together where the text is read, with no shuffle.  A vocabulary too
large to be sent is joined to the pieces of the texts, which are then regrouped per
story with ``collect_list`` of ``(pos, stem)``, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.functions import text as tx
from presswork.functions.lemma import lemmatize
from presswork.functions.porter import porter_stem
from presswork.operators.lexicon import Lexicons
from presswork.operators.masking import NameMask
from presswork.session import stored

#: Largest number of pieces with stems that are sent to all tasks.
MAX_PIECES = 2_000_000


def clean_text(stories: DataFrame, mask: NameMask | None, text_col: str = "story",
               keep: tuple[str, ...] = ("story_id",), out: str = "text", normalize: bool = True) -> DataFrame:
    """Masked (lower-cased) and normalised text; ``mask=None`` skips masking, ``normalize=False`` leaves the rest to :func:`stemmed_docs`."""
    if mask is not None:
        stories = mask.apply(stories.select(*keep, text_col), text_col, keep[0])
    text = F.coalesce(F.col(text_col), F.lit(""))
    return stories.select(*keep, (tx.normalize_text(text) if normalize else text).alias(out))


def token_rows(texts: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("story_id",),
               outer: bool = False) -> DataFrame:
    """Long form ``keep..., pos, token``; ``outer=True`` keeps token-less stories as a null row."""
    explode = F.posexplode_outer if outer else F.posexplode
    return (texts.select(*keep, explode(tx.word_tokens(F.col(text_col))).alias("pos", "token"))
            .withColumn("pos", F.col("pos").cast("int")))


def joined_tokens(texts: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("story_id",)) -> DataFrame:
    """``keep..., words``: each text's tokens with a space between them, a compact form to store."""
    return texts.select(*keep, F.array_join(tx.word_tokens(F.col(text_col)), " ").alias("words"))


def rows_of_joined(words: DataFrame, keep: tuple[str, ...] = ("story_id",)) -> DataFrame:
    """The rows of :func:`token_rows` from the ``words`` of :func:`joined_tokens`; stories without tokens have a null row."""
    tokens = F.when(F.col("words") != "", F.split("words", " "))
    return words.select(*keep, F.posexplode_outer(tokens).alias("pos", "token"))


def with_tags(tokens: DataFrame, lex: Lexicons) -> DataFrame:
    """``tokens`` with the ``tag`` of each ``token``: the lexicon's for its lower-case form, or the fallback.

    The lexicon has a checked size, so it is sent to all tasks and looked up by hash.
    """
    known = tokens.sparkSession.createDataFrame(list(lex.tags.items()), "_form string, _tag string")
    return (tokens.join(F.broadcast(known), F.lower("token") == F.col("_form"), "left")
            .withColumn("tag", F.coalesce("_tag", tx.fallback_tag(F.col("token")))).drop("_form", "_tag"))


def token_dictionary(tokens: DataFrame, lex: Lexicons, token_col: str = "token") -> DataFrame:
    """Per distinct token: tag, pos_class, lemma, stem and whether the stem is kept."""
    d = tokens.select(F.col(token_col).alias("token")).where(F.col("token").isNotNull()).distinct()
    d = with_tags(d, lex).withColumn("pos_class", tx.coarse_pos(F.col("tag")))
    d = d.withColumn("lemma", lemmatize(F.col("token"), F.col("pos_class"), lex.lemma_keys, lex.irregular))
    d = d.withColumn("stem", porter_stem(F.lower("lemma")))
    keep = F.length("stem") > 1
    if lex.stop_words:
        keep = keep & ~F.col("stem").isin(*lex.stop_words)
    return d.withColumn("kept", keep)


def stem_vocabulary(lemmas: DataFrame, lemma_col: str = "lemma") -> DataFrame:
    """Distinct lower-cased lemmas with their Porter stems."""
    d = lemmas.select(F.lower(lemma_col).alias("token")).where(F.col("token").isNotNull()).distinct()
    return d.withColumn("stem", porter_stem(F.col("token")))


def docs_from_rows(rows: DataFrame, dictionary: DataFrame, keep: tuple[str, ...] = ("story_id",)) -> DataFrame:
    """Regroup token rows into space-joined docs of kept stems (empty docs kept)."""
    joined = rows.join(dictionary.select("token", "stem", "kept"), "token", "left")
    item = F.when(F.col("kept"), F.struct("pos", "stem"))
    return (joined.groupBy(*keep)
            .agg(F.array_sort(F.collect_list(item)).alias("_items"))
            .select(*keep, F.array_join(F.transform("_items", lambda x: x["stem"]), " ").alias("doc")))


def text_pieces(texts: DataFrame) -> DataFrame:
    """``piece``: the distinct parts between the blanks of each ``text``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pc.unique(pc.split_pattern(batch.column(0), " ").flatten())], ["piece"])

    return texts.select("text").mapInArrow(cut, "piece string").distinct()


def join_stems(texts: pa.Array, pieces: pa.Array, stems: pa.Array) -> pa.Array:
    """The ``stems`` of each text's ``pieces``, in order, with a space between them; other pieces have none."""
    cut = pc.split_pattern(texts, " ")
    coded = cut.flatten().dictionary_encode()
    # The known pieces are looked up among the few of these texts, so no table of all pieces is built.
    place = pc.index_in(pieces, coded.dictionary)
    found = np.full(len(coded.dictionary), -1)
    found[place.drop_null().to_numpy()] = np.flatnonzero(place.is_valid())
    stem = found[coded.indices.to_numpy()]
    ends = np.concatenate([[0], np.cumsum(stem >= 0)])[np.concatenate([[0], np.cumsum(cut.value_lengths().to_numpy())])]
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), stems.take(pa.array(stem[stem >= 0]))), " ")


def stemmed_docs(texts: DataFrame, lex: Lexicons, keep: tuple[str, ...] = ("story_id",)) -> DataFrame:
    """``keep..., doc``: the kept stems of each masked ``text`` (empty docs kept).  Reads ``texts`` twice."""
    pieces = text_pieces(texts).select("piece", tx.normalize_text(F.col("piece")).alias("text"))
    rows = rows_of_joined(stored(joined_tokens(pieces, keep=("piece",))), ("piece",))
    stems = docs_from_rows(rows, token_dictionary(rows, lex), ("piece",)).where("doc <> ''")
    known = stems.limit(MAX_PIECES + 1).toArrow().combine_chunks()
    if known.num_rows > MAX_PIECES:
        cut = texts.select(*keep, F.posexplode(F.split("text", " ")).alias("pos", "token"))
        return docs_from_rows(cut, stems.select(F.col("piece").alias("token"), F.col("doc").alias("stem"), F.lit(True).alias("kept")), keep)
    sent = texts.sparkSession.sparkContext.broadcast(known)

    @F.arrow_udf("string")
    def stemmed(text: pa.Array) -> pa.Array:
        return join_stems(text, *[c.combine_chunks() for c in sent.value.columns])

    return texts.select(*keep, stemmed("text").alias("doc"))


def preprocess(stories: DataFrame, mask: NameMask | None, lex: Lexicons, text_col: str = "story",
               keep: tuple[str, ...] = ("story_id",)) -> DataFrame:
    """``keep..., doc``: one cleaned document per story, empty docs included."""
    return stemmed_docs(stored(clean_text(stories, mask, text_col, keep, normalize=False)), lex, keep)
