"""Groups the spellings of a corpus: words that differ by one letter, and the form that most use.

The words make up a trie whose edges are a table. Every word walks down it as a state
(word, position, node, edits), all words one level at a time: each level joins the states
with the edges that leave their nodes. One edit is allowed. A state ends where a single
word is left below its edge, which is then compared letter by letter.

If two words differ by one letter, they share their first half or their last. So a word
starts half-way down a trie of the words and half-way down one of the reversed words,
where few edges leave a node."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixturehouse.llm.batches import map_texts, stored

#: ISO 8859-1 bytes of a text, with A-Z made small and a space for all but a-z and À to ÿ.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
#: Ends every word in the trie.
END = "$"
#: Words of more letters, such as runs of one letter, would make a level for each. They
#: are found by what is left of them without one letter.
LONGEST = 32


def latin_words(text: str | None) -> list[bytes]:
    """The words of a text, small, in ISO 8859-1: runs of A-Z, a-z and À to ÿ."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) of all words in whole texts. Words are counted in Python before they are shuffled."""
    def count(_, texts):
        seen = Counter(latin_words(" ".join(t for t in texts if t)))
        return [[w.decode("latin-1") for w in seen], list(seen.values())]

    parts = map_texts(docs.select(F.lit(0).alias("none"), F.col(text).alias("text")), ["none", "text"], count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def letter(text: str, at: str) -> Column:
    return F.expr(f"substring({text}, {at}, 1)")


def bit(at: str) -> str:
    """Which of 64 bits stands for the letter at a position. Letters can share one."""
    return f"ascii(substring(letters, {at}, 1)) % 64"


def both_ways(words: DataFrame) -> DataFrame:
    """(word, side, letters) of each word as it is and reversed."""
    return words.select("word", F.posexplode(F.array("word", F.reverse("word"))).alias("side", "letters")).withColumn("letters", F.concat("letters", F.lit(END)))


def trie_edges(words: DataFrame) -> DataFrame:
    """(depth, side, node, char, found, onward) of the edges that leave nodes with several
    words below. ``found`` has word and n where the edge leads to a single one, else null;
    ``onward`` has a bit for each letter that can follow."""
    steps = both_ways(words).join(words, "word").select("side", "letters", F.struct("word", "n").alias("w"), F.explode(F.expr("sequence(2, length(word))")).alias("depth"))
    edges = steps.groupBy("depth", "side", F.expr("substring(letters, 1, depth)").alias("node"), letter("letters", "depth + 1").alias("char")).agg(
        F.min("w").alias("low"), F.max("w").alias("high"), F.bit_or(F.expr(f"shiftleft(1L, {bit('depth + 2')})")).alias("onward"))
    node = Window.partitionBy("side", "node")
    edges = edges.withColumn("several", F.min("low").over(node) < F.max("high").over(node)).filter("several")
    return stored(edges.select("depth", "side", "node", "char", F.when(F.col("low") == F.col("high"), F.col("low")).alias("found"), "onward"))


def one_level(states: DataFrame, edges: DataFrame) -> DataFrame:
    """The states after the next edge. Those that have reached a single word hold it in ``found``."""
    joined = states.join(edges.drop("depth"), ["side", "node"]).filter("edits = 0 OR char = substring(letters, at + 1, 1)").filter(
        "found IS NULL OR (found.word <> word AND abs(length(found.word) - length(word)) <= 1 AND levenshtein(found.word, word, 1) = 1)")
    ended = F.col("found").isNotNull()
    char, this, following = F.col("char"), letter("letters", "at + 1"), letter("letters", "at + 2")

    def state(condition: Column, steps: int, edits: int | Column) -> Column:
        return F.when(condition, F.struct((F.col("at") + steps).alias("at"), F.lit(edits).alias("edits") if isinstance(edits, int) else edits.alias("edits")))

    fresh = (F.col("edits") == 0) & ~ended
    moves = F.array(
        state(ended | (char == this), 1, F.col("edits")),  # the same letter, or the end of the walk
        state(fresh & (char != this) & (this != END), 1, 1),  # another letter
        state(fresh, 0, 1),  # a letter more
        state(fresh & (char == following) & (this != END), 2, 1))  # a letter less
    return joined.select("word", "side", "letters", F.concat("node", "char").alias("node"), "found", "onward", F.explode(moves).alias("m")).filter("m IS NOT NULL").select(
        "word", "side", "letters", "node", "m.at", "m.edits", "found", "onward").filter(
        f"found IS NOT NULL OR edits = 0 OR getbit(onward, {bit('at + 1')}) = 1").drop("onward")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every word with each that differs by one letter more, less or other."""
    short = words.filter(F.length("word") <= LONGEST + 1)
    edges = trie_edges(short)
    half = F.expr("length(word) div 2")
    starts = stored(both_ways(short).withColumn("at", F.when(F.col("side") == 0, half).otherwise(F.length("word") - half))
                    .withColumn("node", F.expr("substring(letters, 1, at)")).withColumn("edits", F.lit(0)))
    depths = edges.agg(F.min("depth"), F.max("depth")).first()
    found, states = long_near_words(words.filter(F.length("word") > LONGEST)), None
    for depth in range(depths[0] or 0, (depths[1] or -1) + 1):
        here = starts.filter(F.col("at") == depth)
        here = here if states is None else here.unionByName(states.filter("found IS NULL").drop("found"))
        states = stored(one_level(here, edges.filter(F.col("depth") == depth)))
        found = found.union(states.filter("found IS NOT NULL").select("word", "found.word", "found.n"))
    return found.distinct()


def long_near_words(words: DataFrame) -> DataFrame:
    """The same for words of any length, by hashes of the word without each of its letters.
    Hashes take the place of the words until pairs are known."""
    named = words.withColumn("id", F.xxhash64("word"))
    less = named.select("id", F.explode(F.expr("transform(sequence(1, length(word)), i -> struct(i AS at, xxhash64(concat(left(word, i - 1), substring(word, i + 1))) AS rest))")).alias("x")).select("id", "x.*")
    other = less.alias("x").join(less.alias("y"), ["at", "rest"]).filter("x.id <> y.id").select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    fewer = less.join(named.select(F.col("id").alias("b")), F.col("rest") == F.col("b")).select(F.col("id").alias("a"), "b")
    pairs = other.union(fewer).union(fewer.select("b", "a")).distinct()
    one, two = named.select(F.col("id").alias("a"), "word"), named.select(F.col("id").alias("b"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.join(one, "a").join(two, "b").filter("levenshtein(word, near, 1) = 1").select("word", "near", "near_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) of every word with a form: the end of the chain of forms. Each round
    doubles the steps taken; since forms are ever more frequent, chains are short."""
    ends = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(ends.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if moved.filter("moved").isEmpty():
            return ends
        ends = moved.drop("moved")


def spelling_variants(docs: DataFrame, text: str = "text", letters: int = 5, times: int = 3, factor: int = 2) -> DataFrame:
    """One row per word of at least ``letters`` letters that occurs at least ``times`` times:
    word, n, ``n_near`` (words that differ by one letter), ``form`` (the most frequent of
    these, if at least ``factor`` times as frequent as the word; of equal ones the first by
    code points), ``form_n`` and ``root``, where forms lead in the end.

    Null and empty texts have no words, repeated rows count again, and other columns are
    not read. ``letters`` is at least 4, so that half a word tells enough."""
    words = stored(word_counts(docs, text).filter((F.length("word") >= max(letters, 4)) & (F.col("n") >= times)))
    best = F.min(F.struct(-F.col("near_n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    rows = words.join(near, "word", "left")
    known = -F.col("best.col1") >= factor * F.col("n")
    rows = stored(rows.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(known, F.col("best.near")).alias("form"),
                              F.when(known, -F.col("best.col1")).alias("form_n")))
    return rows.join(last_forms(rows.filter("form IS NOT NULL")), "word", "left").withColumn("root", F.coalesce("root", "word"))
