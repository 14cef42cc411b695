"""Generate synthetic training samples for the secret scanner's models when a corpus has no hand-labelled ones."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.llm.rows import deterministic_sample, clean_utf8_text
from moodtide.llm.secret_scan import KEY_CHARACTERS

# Common key alphabets: hexadecimal, base32, base36, base62, and standard and URL-safe base64.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)

# Words that are common in program identifiers and paths, which a corpus of prose may lack.
CODE_VOCABULARY = """
abstract access account adapter add address api application array async auth backup block buffer build cache callback
check class client close column com config connection context controller copy count create customer data debug default
delete display document download dynamic element error event exception execute export factory field file filter find
format function get global graph group handler hash helper html http image index input item java job json key layout
length library link list load lock log manager map max message method model module name network next node number object
open option output package page parse path payment policy process project property provider proxy public query queue
read remove request response result schema search service session set settings size source start state stream string
system table task test text thread time type update user utils validate value version view widget window with work write
""".split()

_FILLER_LENGTH = 100
_WORDS_PER_NAME = 4
_CODE_WORD_FRACTION = 0.25


def generate_labelled_samples(
    docs: DataFrame, max_docs: int = 1000, random_strings: int = 40_000
) -> DataFrame:
    """Generate a deterministic training set with ``sample`` and ``is_random`` columns.

    Negative samples are identifiers in common naming styles, built from the words of up to ``max_docs`` documents so
    that the corpus's own languages are not scored as random. Positive samples are random strings drawn from common
    key alphabets.
    """
    texts = deterministic_sample(
        docs.select("doc_id", clean_utf8_text().alias("text")), max_docs
    )
    negatives = _generate_identifiers(texts).unionByName(
        _generate_fillers(docs.sparkSession)
    )
    positives = _generate_random_strings(docs.sparkSession, random_strings)
    return negatives.withColumn("is_random", F.lit(False)).unionByName(
        positives.withColumn("is_random", F.lit(True))
    )


def _seeded_randint(upper_bound: Column | int, *seeds: Column | str) -> Column:
    return F.pmod(F.xxhash64(*seeds), F.lit(upper_bound)).cast("int")


def _generate_random_strings(spark: SparkSession, count: int) -> DataFrame:
    alphabet = F.get(
        F.lit(list(KEY_ALPHABETS)), _seeded_randint(len(KEY_ALPHABETS), "id")
    )
    positions = F.sequence(F.lit(1), 16 + _seeded_randint(33, "id", F.lit("length")))
    chars = F.transform(
        positions,
        lambda pos: F.substring(
            alphabet, 1 + _seeded_randint(F.length(alphabet), "id", pos), 1
        ),
    )
    return spark.range(count).select(F.array_join(chars, "").alias("sample"))


def _generate_fillers(spark: SparkSession) -> DataFrame:
    """Generate runs of one repeated character, as seen in separator lines and masked keys."""
    characters = spark.tvf.explode(F.split(F.lit(KEY_CHARACTERS), ""))
    return characters.select(F.repeat("col", _FILLER_LENGTH).alias("sample"))


def _generate_identifiers(texts: DataFrame) -> DataFrame:
    """Build identifiers from consecutive words, skipping strings with digits or inner capitals, which may be keys."""
    plain_words = F.regexp_extract_all(
        "text", F.lit(r"(?<![\w+/])[A-Za-z][a-z]*+(?![\w+/])"), 0
    )
    texts = texts.repartition(
        texts.sparkSession.sparkContext.defaultParallelism
    ).select(plain_words.alias("words"))
    group_starts = texts.withColumn(
        "place",
        F.explode(F.sequence(F.lit(1), F.size("words") + 1, F.lit(_WORDS_PER_NAME))),
    )
    word_groups = group_starts.select(
        F.slice("words", "place", _WORDS_PER_NAME).alias("words"), "place"
    )
    word_groups = word_groups.withColumn("seed", F.xxhash64("words", "place"))

    def choose_word(i: int) -> Column:
        code_word = F.get(
            F.split(F.lit(" ".join(CODE_VOCABULARY)), " "),
            _seeded_randint(len(CODE_VOCABULARY), "seed", F.lit(i)),
        )
        use_corpus_word = (
            _seeded_randint(100, F.lit(i), "seed") >= 100 * _CODE_WORD_FRACTION
        )
        return F.coalesce(
            F.when(use_corpus_word, F.lower(F.get("words", i))), code_word
        )

    phrases = word_groups.select(
        F.concat_ws(" ", *map(choose_word, range(_WORDS_PER_NAME))).alias("phrase"),
        "seed",
    )
    casings = F.array("phrase", "phrase", F.initcap("phrase"), F.upper("phrase"))
    separator = F.get(
        F.lit(["", "", "_", "-", "/"]), _seeded_randint(5, "seed", F.lit("separator"))
    )
    numeric_suffix = F.right(
        _seeded_randint(10**9, "seed").cast("string"),
        _seeded_randint(30, "seed", F.lit("digits")) - 20,
    )
    identifier = F.concat_ws(
        " ",
        F.get(casings, _seeded_randint(4, "seed", F.lit("casing"))),
        F.nullif(numeric_suffix, F.lit("")),
    )
    return phrases.select(F.replace(identifier, F.lit(" "), separator).alias("sample"))
