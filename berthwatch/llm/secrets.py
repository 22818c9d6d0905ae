"""Secret scanning with a random forest that removes false positives.

Patterns find two kinds of candidates: long runs of letters, digits and a few signs that hold a
digit or start like an issuer's keys, and every value assigned to a name such as ``db.password``.
Most of these are no secrets in ordinary text, so a random forest trained on labelled findings
judges each by its length, the changes between kinds of characters, how much of it is made of
dictionary words, whether it is part of a path and which word stands before it.

Extraction, features and scoring are DataFrame and SQL expressions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Starts that issuers give their keys; such keys may lack digits.
ISSUED = "AKIA|ASIA|AIza|ghp_|gho_|ghs_|glpat-|xox[abp]-|sk-|eyJ"
RUN = r"[A-Za-z0-9_+/.-]"
APART = r"[^A-Za-z0-9_+/.-]"
CANDIDATE = rf"((?={ISSUED}|[A-Za-z_+/.-]*+[0-9]){RUN}{{12,}}+={{0,2}}+)"
# The word before and what parts it from the candidate; the text's start stands for a word.
FINDING = rf"((?:^|{RUN}++){APART}++){CANDIDATE}"

SECRET_WORDS = "password passwd pwd secret token apikey api_key key auth bearer credential private access signature"
SECRET_NAME = f"(?i:{'|'.join(SECRET_WORDS.split())})s?[0-9_+/.-]"
# A secret-like name with its sign, then a quoted value or one that ends at white space.
NAMED = rf"{RUN}++(?=[\"'\])}}]{{0,2}}+\s*+[:=])(?<={SECRET_NAME}{{0,4}})[\"'\])}}]{{0,2}}+\s*+[:=]{{1,2}}+>?+\s*+"
QUOTED = [rf"({NAMED}{q})([^{q}\r\n]++)" for q in "\"'"]
BARE = rf"({NAMED})([^\s\"']*[^\s\"',;)\]}}])"
PLAIN_WORDS = "commit sha sha1 sha256 md5 digest checksum uuid guid id version build order invoice phone card isbn file path url image page ref"
# Common words and word parts that names, paths and addresses are made of.
DICTIONARY = (
    "about access account admin after album and api app archive article asset author back blog book build "
    "cache category center central change class client cloud code com common community config content "
    "control copy country data date day default design detail device doc domain download edit education "
    "email error event example export family file final first for form forum free from full game gallery "
    "general global group guide health help history home host house html http image import index info "
    "install international item java job lib library life light line link linux list live local login "
    "long mail main manager map market media member menu message mobile model module music name national "
    "network new news note number office online open order org output page park part party password path "
    "people phone photo php picture place plan platform player post press price print private product "
    "profile program project public query quick read release report request research resource review "
    "river road run sample school science search secret section secure server service session set setting "
    "shop show side site software source sport staff standard start state static station status store "
    "story street style summer support system table tag team template test text the theme thread time "
    "title token tool topic total track travel type update upload url user util value version video view "
    "web week width window winter with work world www year your"
).split()

ANYWHERE = 12  # characters from which a secret is masked wherever it stands

FEATURES = [
    "length", "changes", "digits", "capitals", "distinct", "covered", "hexadecimal", "slashes", "dots",
    "assigned", "secret_word", "plain_word", "issued", "signs", "blanks", "password_word",
]


def _one_of(words: str) -> str:
    return "(?i)(^|[^a-z])(" + "|".join(words.split()) + ")s?[^a-z0-9]*$"


def _matches(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` from the start of every word, overlapping: array<struct<before, candidate>>."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(f"(?<!{RUN})(?=({pattern}))"), F.lit(1)),
        lambda whole: F.struct(
            F.ltrim(F.regexp_extract(whole, pattern, 1)).alias("before"),
            F.regexp_extract(whole, pattern, 2).alias("candidate"),
        ),
    )


def candidates(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """(key, before, candidate) for every candidate in every text, repeats included.

    Candidates are looked for after every word, so one may hold another or be the word before it.
    """
    # The blank gives a candidate at the very start something to stand after.
    text = F.concat(F.lit(" "), F.col(text_col))
    found = F.concat(*[_matches(text, pattern) for pattern in (FINDING, *QUOTED, BARE)])
    return docs.select(key, F.explode(found).alias("found")).select(key, "found.*")


def features(findings: DataFrame) -> DataFrame:
    """``findings`` (before, candidate and more) with the columns in FEATURES."""
    text = F.col("candidate")
    length = F.greatest(F.length(text), F.lit(1))

    def share(pattern: str) -> Column:
        return (length - F.length(F.regexp_replace(text, pattern, ""))) / length

    kinds = F.regexp_replace(F.regexp_replace(text, "[a-z]+", "l"), "[A-Z]+", "u")
    kinds = F.length(F.regexp_replace(kinds, "[0-9]+", "d")) - 1
    long_words = sorted((w for w in DICTIONARY if len(w) > 2), key=lambda w: (-len(w), w))
    return findings.withColumns(
        {
            "length": length.cast("double"),
            "changes": kinds / length,
            "digits": share("[0-9]"),
            "capitals": share("[A-Z]"),
            "distinct": F.size(F.array_distinct(F.split(text, ""))) / length,
            "covered": share("(?i)" + "|".join(long_words)),
            "hexadecimal": text.rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("double"),
            "slashes": share("/"),
            "dots": share(r"[.\-]"),
            "assigned": F.col("before").rlike(r"[:=]\s*[\"']?$").cast("double"),
            "secret_word": F.col("before").rlike(f"{SECRET_NAME}*{APART}*$").cast("double"),
            "password_word": F.col("before").rlike("(?i)(password|passwd|pwd)[^a-z]*$").cast("double"),
            "signs": share(r"[^A-Za-z0-9_+/.=\s-]"),
            "blanks": share(r"\s"),
            "issued": text.rlike(f"^({ISSUED})").cast("double"),
            "plain_word": F.col("before").rlike(_one_of(PLAIN_WORDS)).cast("double"),
        }
    )


# Shapes of labelled findings, all made up: word before, fixed start, characters, how many, secret?
SHAPES = [
    ("password=", "", "hex", 18, True), ("password: ", "", "mixed", 14, True),
    ("passwd=", "", "mixed", 20, True), ('token = "', "", "hex", 40, True),
    ("token=", "", "mixed", 36, True), ('secret: "', "", "mixed", 32, True),
    ("api_key=", "", "hex", 32, True), ('key: "', "", "mixed", 40, True),
    ("bearer ", "", "mixed", 48, True), ("auth=", "", "mixed", 24, True),
    ("the ", "AKIA", "upper", 16, True), ("and ", "AKIA", "upper", 16, True),
    ("", "AKIA", "upper", 16, True), ("with ", "ghp_", "mixed", 36, True),
    ("use ", "sk-", "mixed", 40, True), ("is ", "", "mixed", 40, True),
    ("commit ", "", "hex", 40, False), ("sha1: ", "", "hex", 40, False),
    ("md5=", "", "hex", 32, False), ("checksum ", "", "hex", 64, False),
    ("the ", "", "hex", 40, False), ("id=", "", "digits", 14, False),
    ("card ", "", "digits", 16, False), ("and ", "", "digits", 16, False),
    ("the ", "", "digits", 13, False), ("phone: ", "", "digits", 12, False),
    ("uuid ", "", "uuid", 36, False), ("the ", "", "uuid", 36, False),
    ("at ", "www.", "words", 24, False), ("from ", "/home/", "words", 30, False),
    ("file: ", "img/", "words", 20, False), ("see ", "", "words", 26, False),
    ("version ", "", "words", 16, False), ("a ", "", "words", 14, False),
    ("password=", "", "signed", 9, True), ("password: ", "", "signed", 7, True),
    ('secret: "', "", "signed", 11, True), ("token=", "", "signed", 16, True),
    ("password=", "", "letters", 8, True), ("passwd: ", "", "letters", 11, True),
    ("pwd=", "", "lower", 7, True), ("password: ", "", "lower", 10, True),
    ("password=", "", "mixed", 6, True), ("password: ", "", "digits", 6, True),
    ("secret=", "", "mixed", 9, True), ("api_key=", "", "mixed", 10, True),
    ("password: ", "", "listed", 20, False), ("token=", "", "listed", 20, False),
    ('password": "', "", "phrase", 60, False), ("key: ", "", "phrase", 60, False),
    ("key: ", "", "lower", 5, False), ("token: ", "", "lower", 8, False),
    ("access: ", "", "lower", 10, False), ("key=", "", "digits", 2, False),
    ("tokens: ", "", "digits", 4, False), ("signature: ", "", "lower", 3, False),
]


def example_findings(spark: SparkSession, each: int = 150) -> DataFrame:
    """Made-up labelled findings (before, candidate, secret), ``each`` of every shape.

    They stand in for findings that people have judged; ``train`` takes either.  The characters
    are drawn by hashing, so every run makes the same rows.
    """
    shapes = F.array(
        *[
            F.struct(*[F.lit(v).alias(n) for n, v in zip(("before", "start", "kind", "size", "secret"), s)])
            for s in SHAPES
        ]
    )
    rows = spark.range(each).select("id", F.explode(shapes).alias("s")).select("id", "s.*")
    digest = [F.sha2(F.concat_ws(" ", F.lit(i), *rows.columns), 256) for i in range(3)]
    mixed = F.regexp_replace(F.base64(F.unhex(F.concat(*digest))), "[+/=]", "")
    letters = F.translate(mixed, "0123456789", "kwzqxjvhbn")
    parts = [F.substring(digest[0], a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    vocabulary = F.array(*map(F.lit, DICTIONARY))

    def word(i: int) -> Column:
        at = F.pmod(F.xxhash64(F.lit(i), *rows.columns), F.size(vocabulary)).cast("int")
        return F.get(vocabulary, at)

    named = F.concat(
        word(0), F.lit("-"), word(1), F.pmod(F.xxhash64("id", "kind"), F.lit(2000)).cast("string"),
        F.lit("/"), word(2), F.lit("_"), word(3), F.lit("."), word(4),
    )
    drawn = (
        F.when(F.col("kind") == "hex", digest[0])
        .when(F.col("kind") == "digits", F.translate(digest[0], "abcdef", "140729"))
        .when(F.col("kind") == "upper", F.upper(mixed))
        .when(F.col("kind") == "uuid", F.concat_ws("-", *parts))
        .when(F.col("kind") == "words", named)
        .when(F.col("kind") == "signed", F.translate(mixed, "abcdefghijklmnop", "!@#$%&*?!@#$%&*?"))
        .when(F.col("kind") == "letters", letters)
        .when(F.col("kind") == "lower", F.lower(letters))
        .when(F.col("kind") == "listed", word(0))
        .when(F.col("kind") == "phrase", F.concat_ws(" ", word(0), word(1), word(2)))
        .otherwise(mixed)
    )
    return rows.select(
        "before", F.concat("start", F.substring(drawn, F.lit(1), F.col("size"))).alias("candidate"), "secret"
    )


def train(findings: DataFrame, trees: int = 24, depth: int = 7) -> PipelineModel:
    """A forest from labelled findings (before, candidate, secret).

    Rows with a NULL among these are left out.  At least one row must remain.
    """
    labelled = features(findings.dropna(subset=["before", "candidate", "secret"])).withColumn(
        "label", F.col("secret").cast("double")
    )
    forest = RandomForestClassifier(
        featuresCol="judged_by", labelCol="label", numTrees=trees, maxDepth=depth, seed=11
    )
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="judged_by"), forest]).fit(labelled)


def find_secrets(
    docs: DataFrame, model: PipelineModel, key: str = "doc_id", text_col: str = "text", least: float = 0.5
) -> DataFrame:
    """(key, before, secret, probability) for every candidate the forest takes for a secret.

    A secret that a text repeats is listed once for each word before it.  Texts that are NULL or
    empty have none.  Rows with a NULL key are scanned like all others.
    """
    distinct = candidates(docs, key, text_col).distinct()
    scored = model.transform(features(distinct))
    probability = vector_to_array("probability")[1]
    return scored.select(
        key, "before", F.col("candidate").alias("secret"), probability.alias("probability")
    ).where(F.col("probability") >= least)


def redact(
    docs: DataFrame, model: PipelineModel, text_col: str = "text", mask: str = "[secret]", least: float = 0.5
) -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; other texts stay as they are.

    Long secrets are masked wherever they stand, those under ANYWHERE characters only after the
    word they were found with, as they may also be part of other words.  Findings meet their
    documents on a hash of the text, so missing or repeated ids do no harm.
    """
    digest = F.xxhash64(F.lit("text"), F.col(text_col))
    keyed = docs.select(digest.alias("text_hash"), F.col(text_col).alias("text"))
    # Longest first, as a secret may hold another.
    place = F.struct(
        F.length("secret").alias("length"),
        "secret",
        F.when(F.length("secret") < ANYWHERE, F.col("before")).otherwise("").alias("before"),
    )
    secrets = (
        find_secrets(keyed, model, "text_hash", "text", least)
        .groupBy("text_hash")
        .agg(F.sort_array(F.collect_set(place), asc=False).alias("secrets"))
    )
    masked = F.aggregate(
        "secrets",
        F.col("text"),
        lambda t, s: F.replace(t, F.concat(s["before"], s["secret"]), F.concat(s["before"], F.lit(mask))),
    )
    rows = docs.select(F.struct("*").alias("row"), digest.alias("text_hash"), F.col(text_col).alias("text"))
    return (
        rows.join(secrets, "text_hash", "left")
        .withColumn("text", F.when(F.col("secrets").isNull(), F.col("text")).otherwise(masked))
        .select("row", "text")
        .withColumn("row", F.col("row").withField(text_col, F.col("text")))
        .select("row.*")
    )
