"""Find credentials in texts, with a random forest to remove false positives.

Candidates are all parts of a text that could be a key or password: known key
formats, whatever follows the name of a credential, passwords in URLs, and long
runs of letters and digits, wherever in a word they stand. The forest judges
each by its length, how often its characters change class, how much of it is
made of dictionary words, the path of its text and the neighbouring words. It
learns from labelled findings: reviewed ones if given, those candidates that
known key formats and value types settle by themselves, and example phrases
that set credentials against checksums, commits and ids of the same form.
Everything is DataFrame work, down to the forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm.storage import shared_folder, stored

NAMES = r"(?i:passw|passphrase|pwd|token|secret|(?:api|access|private|account)[_-]?key|credential|auth(?!or))"
#: How running text speaks of credentials.
SPOKEN_NAMES = NAMES + r"|(?i:\b(?:api|access|private|account|signing|encryption) key\b|\bbearer\b|\blog ?in\b)"
#: Keys that their form gives away; the last form is a JSON web token.
KEY_FORMATS = (
    r"(?:(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])|gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])|xox[abprs]-[A-Za-z0-9-]{10,}+|sk_live_[A-Za-z0-9]{16,}+"
    r"|eyJ[A-Za-z0-9_-]{5,}+\.[A-Za-z0-9_-]{5,}+(?:\.[A-Za-z0-9_-]++)?)"
)
#: From the name of a credential up to its value, and from a URL's scheme up to the password.
NAME_LEAD = NAMES + r"""[\w.-]{0,40}[\\"'\]]{0,3}\s{0,9}[=:]{1,3}>?\s{0,9}(?:(?i:bearer|basic)\s{1,9})?\\?["'`]?"""
URL_LEAD = r"""://[^\s:/@"']{0,200}:"""
#: A quoted value ends at its quote. Others end at a blank, at signs before a blank, or where the next field begins.
NAMED_VALUE = (
    r"""(?:(?<=\\["'])(?:(?!\\["'])\S)++|(?<=")(?:\\\S|[^\s"\\])++|(?<=')(?:\\\S|[^\s'\\])++|(?<=`)[^\s`]++"""
    r"""|(?<!["'`])(?:(?![&;,]["']?[\w.-]{1,40}["']?[=:]|["'`,;.:)\]}>]{1,9}(?:\s|$))\S)++)"""
)
#: A run of 12 or more characters, which ends where one of the other forms begins.
RUN = rf"(?<![A-Za-z0-9])(?=[A-Za-z0-9][A-Za-z0-9+/_-]{{11}})(?:(?!(?<![A-Za-z0-9]){KEY_FORMATS}|{NAME_LEAD}\S)[A-Za-z0-9+/_-]){{12,}}+"
CANDIDATE = rf"({NAME_LEAD})({NAMED_VALUE})|({URL_LEAD})([^\s/\"']+)(?=@)|((?<![A-Za-z0-9]){KEY_FORMATS}|{RUN})"
#: Set around candidates while words are told apart; Unicode keeps this character out of texts.
MARK = "\uffff"
#: Values that may well stand elsewhere in a text without being a secret there.
ORDINARY = r"^(?:\p{L}{1,11}|[0-9.,:/-]{1,11}|.{1,5})$"
STAND_INS = r"(?i)(example|sample|dummy|placeholder|changeme|xxxx|your)"
TEST_PATHS = r"(?i)(^|[/_.-])(tests?|examples?|samples?|docs?|mocks?|fixtures?)([/_.-]|$)"
CHANGES = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])|(?<=[^A-Za-z0-9])(?=[A-Za-z0-9])"
#: Hex digests of the usual lengths, and UUIDs.
DIGEST = r"(?i)^(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})$"
#: Made-up phrases that the forest learns from besides the texts' own candidates. Values of one form stand in both lists,
#: so that only the neighbouring words tell them apart.
SECRET_PHRASES = (
    "mysql -u root -p{password} shop", "mysqldump -h db -p{password} all", "sshpass -p {password} ssh host", "the password is {password} for now", "log in with password {password} please",
    "admin password {password} works", "your new passphrase {password} expires", "api key {mixed} for maps", "the secret key {mixed} was sent", "use access token {mixed} here", "bearer {mixed} was refused",
    "our token {sha1} leaked", "the api token is {sha1} today", "secret {md5} of the client", "client secret {sha256} for login", "the api key is {uuid} there", "private key {sha256} of the wallet",
)
OTHER_PHRASES = (
    "commit {sha1} broke it", "fixed in revision {sha1} last week", "merge {sha1} into main", "the sha256 checksum is {sha256} here", "image digest sha256:{sha256} pulled", "verify hash {sha256} first",
    "md5 sum {md5} of the archive", "trace {md5} took long", "etag {md5} is unchanged", "request id {uuid} failed", "user {uuid} signed up", "the device {uuid} is offline", "see {uuid} and others",
    "integrity sha512-{mixed} of the script", "object id {mixed} not found", "document {mixed} was moved", "video {password} is online", "part number {password} in stock", "order {password} was shipped", "build {password} passed",
    "the password of account {number} was reset", "log in as customer {number} with your token", "a secret meeting about order {number} today", "the token came with invoice {number} then", "password and {number} or",
    "the password hint says {word} in capitals", "log in to {word} with the token", "the secret of {word} is out", "token and password of {word} end",
)
#: Examples of each phrase.
EXAMPLES = 40
#: Places that the neighbouring words are hashed to.
WORD_PLACES = 128
#: Values that the forest learns from at most, half of them for each label, chosen by their hash.
MOST_FINDINGS = 20_000
FEATURES = ("size", "changes", "digits", "vowels", "variety", "known", "test_path", "named", "stand_in", "spoken_of", "option", "digest")


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """One row for each candidate in ``docs``: doc_id, position (of its word), path, name, value, before, after, around (five words before and two after)."""
    marked = F.regexp_replace(F.replace("text", F.lit(MARK), F.lit("?")), CANDIDATE, f"$1$3{MARK}$2$4$5{MARK}")
    words = docs.select("doc_id", F.col(path).alias("path"), F.split(marked, r"\s+").alias("words"))
    at = lambda i: F.replace(F.coalesce(F.get("words", i), F.lit("")), F.lit(MARK), F.lit(""))
    hit = lambda w, i: F.when(F.contains(w, F.lit(MARK)), F.struct(i.alias("position"), F.split(w, MARK).alias("parts"), F.concat_ws(" ", at(i - 2), at(i - 1)).alias("before"), at(i + 1).alias("after"), F.concat_ws(" ", *[at(i + step) for step in (-5, -4, -3, -2, -1, 1, 2)]).alias("around")))
    found = words.select("doc_id", "path", F.explode(F.filter(F.transform("words", hit), lambda h: h.isNotNull())).alias("h")).select("doc_id", "path", "h.*")
    # Every second part is a value, and the one before it leads up to it.
    each = found.select("*", F.posexplode("parts").alias("at", "value")).filter("at % 2 = 1").withColumn("lead", F.get("parts", F.col("at") - 1))
    parts = each.select(
        "doc_id", "position", "path", F.regexp_extract("lead", r"([A-Za-z_][\w.-]*)[^A-Za-z0-9]*[=:][^A-Za-z0-9]*$", 1).alias("name"), "value",
        F.when(F.col("at") == 1, F.concat_ws(" ", "before", "lead")).otherwise(F.col("lead")).alias("before"), "after", "around",
    )
    likely = F.col("value").rlike("[0-9]") | F.col("value").rlike("^[A-Z]{16,}$") | F.col("value").rlike(f"^{KEY_FORMATS}$") | _named()
    return parts.filter(likely)


def _in_url() -> Column:
    """Whether the value is the password of a URL."""
    return F.col("before").rlike(URL_LEAD + "$")


def _named() -> Column:
    """Whether the name before the value, or a word just before it, speaks of a credential."""
    return F.col("name").rlike(NAMES) | (F.col("before").rlike(NAMES) & F.col("before").rlike(r"[=:]")) | _in_url()


def settled_label() -> Column:
    """1 for values in a known key format or named as a credential, 0 for plain numbers, plain words, stand-ins and digests far from any such name, else NULL."""
    stand_in = F.col("value").rlike(STAND_INS) | F.col("value").rlike("^[0-9+/_-]+$") | (F.col("value").rlike("^[A-Za-z]+$") & ~_named())
    digest = F.col("value").rlike(DIGEST) & ~_named() & ~F.col("around").rlike(SPOKEN_NAMES)
    return F.when(F.col("value").rlike(f"^{KEY_FORMATS}$"), 1).when(stand_in | digest, 0).when(_in_url() | (_named() & F.col("value").rlike("[0-9]")), 1)


def example_findings(spark: SparkSession) -> DataFrame:
    """Candidates in the example phrases, each with the label of its phrase."""
    seed = F.concat("phrase", F.col("n").cast("string"))
    mixed = F.translate(F.base64(F.unhex(F.sha2(seed, 256))), "+/=", "")
    values = {
        "sha1": F.sha1(seed), "sha256": F.sha2(seed, 256), "md5": F.md5(seed), "mixed": F.substring(mixed, 1, 36), "password": F.concat(F.substring(mixed, 1, 12), F.lit("7")),
        "uuid": F.regexp_replace(F.md5(seed), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"),
    }
    values |= {"number": F.rpad(F.crc32(seed).cast("string"), 16, "4071"), "word": F.upper(F.substring(F.translate(F.md5(seed), "0123456789", "lmnoprstui"), 1, 18))}
    phrases = spark.createDataFrame([(p, 1) for p in SECRET_PHRASES] + [(p, 0) for p in OTHER_PHRASES], "phrase string, label int")
    text = F.col("phrase")
    for form, value in values.items():
        text = F.replace(text, F.lit("{" + form + "}"), value)
    texts = phrases.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(EXAMPLES)))).select(F.col("label").alias("doc_id"), text.alias("text"), F.lit(None).cast("string").alias("source"))
    return candidates(texts).withColumn("label", F.col("doc_id")).withColumn("doc_id", F.lit(None))


def with_features(found: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """Add the forest's features, and the label 0 to values without one that consist of dictionary words.

    The dictionary is the letter runs that stand as words in at least two texts of ``docs``.
    """
    value, n = F.col("value"), F.length("value")
    runs = F.filter(F.split(F.lower("value"), "[^a-z]+"), lambda r: F.length(r) >= 3)
    rows = found.withColumn("runs", runs)
    wanted = stored(rows.select(F.explode("runs").alias("run")).distinct(), folder, "letter-runs")
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("run"))
    common = stored(words.join(wanted, "run").groupBy("run").count().filter("count > 1").select("run"), folder, "dictionary")
    covered = rows.select("value", F.explode(F.array_distinct("runs")).alias("run")).distinct().join(common, "run").groupBy("value").agg(F.sum(F.length("run")).alias("covered"))
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / n
    vector = {
        "size": n, "changes": share(CHANGES), "digits": share("[0-9]"), "vowels": share("(?i)[aeiou]"), "variety": F.size(F.array_distinct(F.split("value", ""))) / n,
        "known": F.coalesce(F.col("covered"), F.lit(0)) / n, "test_path": F.coalesce(F.col("path").rlike(TEST_PATHS), F.lit(False)), "named": _named(),
        "spoken_of": F.concat_ws(" ", "around", "before").rlike(SPOKEN_NAMES), "option": F.col("before").rlike(r"(^|\s)-$") & value.startswith("p"), "digest": value.rlike(DIGEST),
        "stand_in": F.concat_ws(" ", "before", "value", "after").rlike(STAND_INS),
    }
    letters = F.aggregate(F.array_distinct("runs"), F.lit(0), lambda total, run: total + F.length(run))
    plain = (F.col("covered") == letters) & (F.col("covered") * 2 >= n)
    full = rows.join(covered, "value", "left").withColumn("label", F.coalesce("label", F.when(plain, 0)))
    near = F.array_distinct(F.filter(F.split(F.lower(F.concat_ws(" ", "before", "around")), r"[^\p{L}]+"), lambda w: F.length(w) > 0))
    parts = full.withColumn("own", array_to_vector(F.array(*[vector[f].cast("double") for f in FEATURES]))).withColumn("near", near)
    hashed = HashingTF(numFeatures=WORD_PLACES, binary=True, inputCol="near", outputCol="words").transform(parts)
    return VectorAssembler(inputCols=["own", "words"], outputCol="features").transform(hashed).drop("runs", "covered", "own", "near", "words")


def train(findings: DataFrame, examples: DataFrame | None = None) -> RandomForestClassificationModel | None:
    """Fit the forest on rows with ``features`` and a ``label`` of 0 or 1, and on all ``examples``, which are few; None if either label is missing."""
    known = findings.filter(F.col("label").isin(0, 1)).select(F.col("label").cast("double").alias("label"), "value", "features")
    # However often a value occurs, it counts once for a label, with the features of one of its places.
    values = known.groupBy("label", "value").agg(F.min_by("features", F.xxhash64(vector_to_array("features"))).alias("features"))
    some = lambda label: values.filter(F.col("label") == label).orderBy(F.xxhash64("value"), "value").limit(MOST_FINDINGS // 2)
    sample = some(0).unionByName(some(1))
    if examples is not None:
        sample = sample.unionByName(examples.select(F.col("label").cast("double").alias("label"), "value", "features"))
    if sample.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(numTrees=40, maxDepth=10, featureSubsetStrategy="onethird", seed=1).fit(sample)


def precision_and_recall(findings: DataFrame) -> tuple[float | None, float | None]:
    """Of a forest that learns from four fifths of the labelled findings, measured on the others; None where there is nothing to divide by.

    Findings with the same words around them are on the same side.
    """
    kept_out = F.crc32("around") % 5 == 0
    forest = train(findings.filter(~kept_out))
    if forest is None:
        return None, None
    scored = forest.transform(findings.filter(kept_out & F.col("label").isNotNull()))
    hit, said, true = (F.count_if(c) for c in ((F.col("prediction") == 1) & (F.col("label") == 1), F.col("prediction") == 1, F.col("label") == 1))
    return tuple(scored.agg(F.try_divide(hit, said), F.try_divide(hit, true)).first())


def scan(docs: DataFrame, findings: DataFrame | None = None, path: str = "source") -> DataFrame:
    """Per candidate: doc_id, position, name, value, score (of being a secret) and is_secret.

    ``findings`` are reviewed ones: value and label (1 secret, 0 not), which
    replace the settled labels of the same values. Texts that are NULL or empty
    have no candidates; each of several repeated rows has its own. A score
    of 0.5 or more counts as a secret.
    """
    folder = shared_folder(docs.sparkSession, "secret-scan")
    found = stored(candidates(docs, path), folder, "candidates")
    known = found.withColumn("label", settled_label())
    if findings is not None:
        reviewed = findings.groupBy("value").agg(F.max("label").alias("reviewed"))
        known = known.join(reviewed, "value", "left").withColumn("label", F.coalesce("reviewed", "label")).drop("reviewed")
    both = known.withColumn("example", F.lit(False)).unionByName(example_findings(docs.sparkSession).withColumn("example", F.lit(True)))
    rows = stored(with_features(both, docs, folder), folder, "features")
    own = rows.filter(~F.col("example"))
    forest = train(own, rows.filter("example"))
    scored = forest.transform(own.drop("label")).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "position", "name", "value", "score", (F.col("score") >= 0.5).alias("is_secret"))


def report(docs: DataFrame) -> DataFrame:
    """The scan without the secrets themselves: doc_id, position, name, value_sha256, n_chars, score, is_secret."""
    return scan(docs).select("doc_id", "position", "name", F.sha2("value", 256).alias("value_sha256"), F.length("value").alias("n_chars"), "score", "is_secret")


def redact(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in its text replaced by ``mask``, and n_chars, if there is one, counted anew for changed texts."""
    folder = shared_folder(docs.sparkSession, "redaction")
    longest = lambda a, b: F.when(F.length(a) > F.length(b), -1).when(F.length(a) < F.length(b), 1).when(a < b, -1).when(a > b, 1).otherwise(0)
    secrets = scan(docs).filter("is_secret").groupBy(F.col("doc_id").alias("_id")).agg(F.array_sort(F.collect_set("value"), longest).alias("_secrets"))
    found = docs.join(stored(secrets, folder, "secrets"), docs["doc_id"].eqNullSafe(F.col("_id")), "left")
    # What may be an ordinary word elsewhere is masked only where a credential stands.
    exactly = lambda value: F.concat(F.lit(f"({NAME_LEAD}|{URL_LEAD})\\Q"), F.replace(value, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E(?![A-Za-z0-9])"))
    in_place = F.lit("$1" + mask.replace("\\", "\\\\").replace("$", "\\$"))
    hide = lambda text, value: F.when(value.rlike(ORDINARY), F.regexp_replace(text, exactly(value), in_place)).otherwise(F.replace(text, value, F.lit(mask)))
    clean = F.aggregate("_secrets", F.col("text"), hide)
    out = found.withColumn("text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(clean))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_secrets").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return out.select(docs.columns)
