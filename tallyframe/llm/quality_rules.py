"""Quality rules for documents: repetition limits and distance from the language's usual histograms.

Each document's character classes and common words are counted as histograms and
compared, by Jensen-Shannon distance, with the usual histograms of its language:
the mean of its documents, which leans on the mean of all languages the more the
fewer documents there are. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.storage import stored
from tallyframe.sources.tables import read_table

WHITE_SPACE = r" \t\n\x0B\f\r"

#: Frequent function words of each language, most frequent first; other languages are compared by characters alone.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "on", "was"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
    "it": ["di", "e", "il", "la", "che", "in", "a", "per", "un", "del", "è", "non"],
    "pt": ["de", "a", "o", "que", "e", "do", "da", "em", "um", "para", "com", "os"],
    "nl": ["de", "van", "het", "een", "en", "in", "is", "dat", "op", "te", "voor", "met"],
    "sv": ["och", "i", "att", "det", "som", "en", "på", "är", "av", "för", "med", "till"],
    "pl": ["i", "w", "na", "z", "się", "do", "nie", "to", "że", "jest", "o", "od"],
    "ru": ["и", "в", "не", "на", "что", "с", "он", "я", "как", "по", "это", "к"],
    "tr": ["ve", "bir", "bu", "da", "de", "için", "ile", "olarak", "çok", "daha", "olan", "gibi"],
    "id": ["yang", "dan", "di", "dengan", "untuk", "pada", "dari", "ini", "dalam", "adalah", "itu", "tidak"],
}

#: Character classes as regular-expression sets; white space and all other characters are two more.
CHARACTER_CLASSES = {"upper": "A-Z", "digit": "0-9", "symbol": "#*$%&|<>", "punctuation": r".,;:!?'\"()\-"}

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Histograms of shorter documents say too little to reject them.
MIN_CHARACTERS_FOR_DISTANCE = 200
MIN_WORDS_FOR_DISTANCE = 50
#: A long number or key in a text of 200 characters stays below this.
MAX_CHARACTER_DISTANCE = 0.32
MAX_WORD_DISTANCE = 0.35
#: The mean of all languages counts like this many documents in each language's reference.
SHARED_WEIGHT = 20
#: A language code, perhaps with a region or script; there are few enough of them to broadcast a row for each.
LANGUAGE_CODE = "^([A-Za-z]{2,3})([-_].*)?$"


def _count_of(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _shares(counts: Column) -> Column:
    """Counts as shares of their sum; all zero when there is nothing to count."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.transform(counts, lambda x: F.when(total > 0, x / total).otherwise(F.lit(0.0)))


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Distance (0 to 1) between two arrays of shares of equal length."""
    def part(x: Column, m: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / m)).otherwise(F.lit(0.0))

    terms = F.zip_with(p, q, lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def _with_histograms(rows: DataFrame) -> DataFrame:
    """Add the words of ``_text`` and the shares of character classes and common words."""
    text, words = F.col("_text"), F.col("_words")
    rows = (rows.withColumn("_words", F.array_remove(F.split(text, f"[{WHITE_SPACE}]+"), ""))
            .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
            .withColumns({f"_{name}": _count_of(text, chars) for name, chars in CHARACTER_CLASSES.items()}))
    classes = [F.col(f"_{name}") for name in CHARACTER_CLASSES]
    white = F.length(text) - F.col("word_chars")
    letters = F.col("word_chars") - sum(classes[1:], classes[0])
    lists = F.create_map(*[x for lang, listed in COMMON_WORDS.items()
                           for x in (F.lit(lang), F.array(*map(F.lit, listed)))])
    rows = rows.withColumn("_listed", F.element_at(lists, F.col("_lang")))
    size = len(next(iter(COMMON_WORDS.values())))
    counted = [F.coalesce(F.size("_words") - F.size(F.array_remove(words, F.element_at("_listed", k + 1))), F.lit(0))
               for k in range(size)]
    return (rows.withColumn("_common", F.array(*counted))
            .withColumn("_character_shares", _shares(F.array(*classes, white, letters).cast("array<double>")))
            .withColumn("_word_shares", _shares(F.concat("_common", F.array(
                F.size("_words") - F.aggregate("_common", F.lit(0), lambda a, x: a + x))).cast("array<double>"))))


def _repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside five-word windows that the text holds more than once."""
    window = F.transform(
        F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1)),
        lambda i: F.xxhash64(*[F.element_at("_words", i + k) for k in range(WINDOW)]))
    rows = rows.withColumn("_windows", F.when(F.size("_words") >= WINDOW, window).otherwise(F.array().cast("array<bigint>")))
    # Only texts with a repeated window pay for finding its places.
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    rows = rows.withColumn("_placed", F.when(repeated, placed))
    pairs = F.zip_with("_placed", F.slice("_placed", F.lit(2), F.size("_placed")),
                       lambda x, y: F.when(x["h"] == y["h"], F.array(x["i"], y["i"])).otherwise(F.array().cast("array<int>")))
    rows = rows.withColumn("_places", F.when(F.col("_placed").isNotNull(), F.array_sort(F.array_distinct(F.flatten(pairs)))))
    covered = F.zip_with("_places", F.slice("_places", F.lit(2), F.size("_places")),
                         lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    return rows.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long"))


def language_references(measured: DataFrame) -> DataFrame:
    """Usual shares of character classes and common words per language.

    They are means over all documents that pass the base rules, together with the
    mean of all languages, which counts like :data:`SHARED_WEIGHT` documents. The
    row of documents without a language, named by an empty string, lists the
    character shares of all languages.
    """
    n_classes, n_words = len(CHARACTER_CLASSES) + 2, len(next(iter(COMMON_WORDS.values()))) + 1
    sums = measured.where(~F.col("base_failed")).groupBy("_lang").agg(
        F.count("*").alias("documents"),
        *[F.sum(F.col("_character_shares")[k]).alias(f"c{k}") for k in range(n_classes)],
        *[F.sum(F.col("_word_shares")[k]).alias(f"w{k}") for k in range(n_words)])
    # One row a language by now. Only languages with listed words tell how usual those are.
    every = Window.partitionBy(F.lit(0))
    listed = F.col("_lang").isin(*COMMON_WORDS)

    def usual(name: str, counts: Column) -> Column:
        shared = F.sum(F.when(counts, F.col(name))).over(every) / F.sum(F.when(counts, F.col("documents"))).over(every)
        return (F.col(name) + SHARED_WEIGHT * shared) / (F.col("documents") + SHARED_WEIGHT)

    references = sums.select(
        F.col("_lang").alias("_reference_lang"),
        F.array(*[usual(f"c{k}", F.lit(True)) for k in range(n_classes)]).alias("characters"),
        F.when(listed, F.array(*[usual(f"w{k}", listed) for k in range(n_words)])).alias("_usual_words"))
    own = references.where("_reference_lang != ''").select(
        "_reference_lang", F.array("characters").alias("_usual_characters"), "_usual_words")
    return own.unionByName(references.agg(F.collect_list("characters").alias("_usual_characters")).select(
        F.lit("").alias("_reference_lang"), "_usual_characters", F.lit(None).cast("array<double>").alias("_usual_words")))


def _inputs(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.struct("*").alias("document"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("_text"),
        F.coalesce(F.lower(F.regexp_extract(F.col("lang").cast("string"), LANGUAGE_CODE, 1)), F.lit("")).alias("_lang"))


def judge_quality(documents: DataFrame) -> DataFrame:
    """Measure every document and decide whether to keep it.

    ``documents`` needs ``text`` and ``lang``. All its columns come back unchanged
    in the struct ``document``, so names cannot clash. Added columns:

    * ``n_words`` (runs of non-white-space), ``word_chars``, ``n_symbols``,
      ``n_dup_lines`` (lines with a word that repeat an earlier line) and
      ``n_repeat_words`` (words in five-word windows found more than once);
    * ``base_failed``: fewer than 10 words, or over 20 % repeated words;
    * ``character_distance``, ``word_distance``: Jensen-Shannon distance from
      the language's usual histograms; null where the text is too short to tell,
      for words also where the language has no list of common ones;
    * ``kept``: neither base rule nor a distance limit fails.

    A null text is empty and fails. A document without a language code is compared
    with the language that is nearest to it. Repeated rows are judged alike; an empty
    table gives an empty result.
    """
    measured = _repeated_words(_with_histograms(_inputs(documents)))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    measured = (measured.withColumn("n_words", F.size("_words").cast("long"))
                .withColumn("n_symbols", F.col("_symbol").cast("long"))
                .withColumn("_lines", lines)
                .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
                .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
                .select("document", "_lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        "_character_shares", "_word_shares", F.length("_text").alias("_length")))
    # Written once: the texts are measured a single time, and later filters stay above.
    measured = stored(measured, "quality")
    judged = measured.join(F.broadcast(language_references(measured)), F.col("_lang") == F.col("_reference_lang"), "left")
    known = F.col("_lang").isin(*COMMON_WORDS)
    judged = (judged.withColumn("character_distance", F.when(
                  F.col("_length") >= MIN_CHARACTERS_FOR_DISTANCE,
                  F.array_min(F.transform("_usual_characters", lambda usual: jensen_shannon_distance(F.col("_character_shares"), usual)))))
              .withColumn("word_distance", F.when(
                  known & (F.col("n_words") >= MIN_WORDS_FOR_DISTANCE),
                  jensen_shannon_distance(F.col("_word_shares"), F.col("_usual_words")))))
    far = (F.coalesce(F.col("character_distance") > MAX_CHARACTER_DISTANCE, F.lit(False))
           | F.coalesce(F.col("word_distance") > MAX_WORD_DISTANCE, F.lit(False)))
    return judged.withColumn("kept", ~F.col("base_failed") & ~far).select(
        "document", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "character_distance", "word_distance")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")).select(
        F.col("document.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance")
