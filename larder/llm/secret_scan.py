"""Scan texts for secrets and let a random forest remove false findings.

Patterns find every value assigned to a credential's name, every password in a
web address and every long run of key-like characters with a digit.  Most runs are
harmless: order numbers, digests in paths, part of an address.  A forest
trained on labelled findings tells them apart by length, changes between kinds
of character, share of dictionary words, whether the run is part of a path,
and the words beside it.  Everything runs as SQL expressions and Spark ML in
the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CREDENTIAL = r"token(?!s|i)|secret|passw|passphrase|pwd|credential|api.?key|access.?key|private.?key|auth(?!or(?!iz))|bearer"
#: A credential's name, not that of its size or kind, and what stands between it and its value.
ASSIGNED = (rf"(?i:(?:{CREDENTIAL})(?![a-z0-9_.-]{{0,20}}(?:count|type|length|limit|size|expir))[a-z0-9_.-]{{0,20}}"
            r"""["']? {0,3}[=:]{1,2}>? {0,3}(?:(?:bearer|basic) {1,3})?["']?)""")
#: A user's name in a web address, before the password.
LOGIN = r"://[^\s/:@]{0,64}:"
#: A quoted value whole, a parameter of an address up to the next one, and else all up to a space, less closing marks.
#: Nothing that was matched is given back (``++``, ``*+``), so the time taken grows with the text's length only.
VALUE = r"""(?:(?<=")[^"\n]++(?=")|(?<=')[^'\n]++(?=')|(?<=[?&][A-Za-z0-9_.-]{1,40}=)[^\s&#"'<>]++""" \
        r"""|(?!(?i:bearer|basic) )[^\s"'=>](?:(?:(?!,["'])[,;.)\]}"'<>])*+[^\s,;.)\]}"'<>]++)*+)"""
#: A run of 16 or more key characters with a digit, and padding; the lookbehind makes it start where the run does.
KEY = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*[0-9])[A-Za-z0-9_+/-]{16,}={0,2}"
#: The short lookbehinds come first since they rule out most places at little cost.
CANDIDATE = rf"""(?<=[=:> "'])(?<=[=:]>? {{0,3}}(?i:(?:bearer|basic) {{1,3}})?["']?)(?<={ASSIGNED}){VALUE}""" \
            rf"|(?<=:)(?<={LOGIN})[^\s/@]++(?=@)|{KEY}"
#: Words that speak for a name or an example rather than for a random key.
DICTIONARY = ["access", "admin", "api", "build", "changeme", "client", "config", "data", "default", "demo", "dummy",
              "example", "file", "http", "image", "index", "key", "local", "name", "order", "page", "path",
              "placeholder", "public", "release", "sample", "secret", "server", "test", "token", "user", "version"]
#: Characters of context on either side of a finding.
CONTEXT = 80
FEATURES = {
    "length": "length(value)",
    "changes": r"regexp_count(value, '(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])')",
    "digits": "regexp_count(value, '[0-9]') / length(value)",
    "kinds": "cast(value rlike '[a-z]' as int) + cast(value rlike '[A-Z]' as int) + cast(value rlike '[_+/=-]' as int)",
    "covered": f"1 - length(regexp_replace(lower(value), '{'|'.join(DICTIONARY)}', '')) / length(value)",
    "path": r"cast(value rlike '/.*/' or before rlike '(://|[./\\\\])[^ ]*$' as int)",
    "assigned": r"""cast(before rlike '[=:] *["\']?$' as int)""",
    "credential": f"cast(lower(before) rlike '({CREDENTIAL})[^ ]* *[=:]? *[^ ]?$' as int)",
    "near_credential": f"cast(lower(concat(before, ' ', after)) rlike '{CREDENTIAL}' as int)",
}


def findings(docs: DataFrame) -> DataFrame:
    """``doc_id, start, value, before, after``: every candidate, its character offset and its context.

    A NULL or empty text has none; a repeated value is found at each place.
    """
    parts = (docs.where(F.col("text").rlike(CANDIDATE))
             .select("doc_id", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values"),
                     F.split("text", CANDIDATE, -1).alias("around")))
    # The text is around[0] values[0] around[1] values[1] ...; offsets follow from the lengths.
    ends = F.expr("""aggregate(sequence(0, size(values) - 1), array(0L), (ends, i) ->
        concat(ends, array(element_at(ends, -1) + length(around[i]) + length(values[i]))))""")
    return (parts.withColumn("ends", ends)
            .select("doc_id", "around", "ends", "values", F.posexplode("values").alias("i", "value"))
            .select("doc_id", F.expr("ends[i] + length(around[i])").alias("start"), "value",
                    F.expr(f"right(concat(if(i = 0, '', values[greatest(i - 1, 0)]), around[i]), {CONTEXT})").alias("before"),
                    F.expr(f"left(around[i + 1], {CONTEXT})").alias("after")))


def featured(found: DataFrame) -> DataFrame:
    columns = [F.expr(e).cast("double").alias(c) for c, e in FEATURES.items()]
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep") \
        .transform(found.select("*", *columns)).drop(*FEATURES)


def judge_findings(found: DataFrame, labelled: DataFrame, trees: int = 20, depth: int = 5) -> DataFrame:
    """``found`` with ``probability`` that a finding is a secret, and ``is_secret`` (at least a half).

    ``labelled`` has findings with ``is_secret`` (1, 0; NULL is ignored).  If all
    labels are alike, every finding gets that label; without labels every finding
    counts as a secret, since nothing shows that one is false.
    """
    known = labelled.where("is_secret is not null").withColumn("label", F.col("is_secret").cast("double"))
    seen = known.agg(F.min("label").alias("least"), F.max("label").alias("most")).first()
    if seen.least == seen.most:
        probability: Column = F.lit(1.0 if seen.least is None else seen.least)
        return found.withColumn("probability", probability).withColumn("is_secret", probability >= 0.5)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featuresCol="features", labelCol="label",
                                    probabilityCol="chances", predictionCol="verdict", rawPredictionCol="votes")
    model = forest.fit(featured(known).select("features", "label"))
    return (model.transform(featured(found)).withColumn("probability", vector_to_array("chances")[1])
            .withColumn("is_secret", F.col("probability") >= 0.5)
            .drop("features", "votes", "chances", "verdict"))


def label_by_form(found: DataFrame) -> DataFrame:
    """Label the findings whose form settles the case, for a corpus without reviewed findings.

    Assigned to a credential's name, or a password in a web address: a secret.  Else,
    digits only or part of a web address: harmless.  All others stay unlabelled, and
    so do words of a program that stand for a missing value.
    """
    before, value = F.col("before"), F.col("value")
    assigned = before.rlike(f"{ASSIGNED}$") & ~value.rlike("^(?i:null|none|nil|true|false|undefined)$")
    login = before.rlike(f"{LOGIN}$") & F.col("after").startswith("@")
    return found.withColumn("is_secret", F.when(assigned | login, 1)
                            .when(value.rlike("^[0-9_+/=-]+$") | before.rlike("://[^ ]*$"), 0))


def scan(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Every finding in ``docs`` with its verdict; labels come from ``labelled`` or from the findings' form.

    A secret by its form stays one, however rare its form is among those the forest learns from.
    """
    found = findings(docs.select("doc_id", "text")).checkpoint()
    if labelled is not None:
        return judge_findings(found, labelled)
    known = label_by_form(found)
    judged = judge_findings(known.withColumnRenamed("is_secret", "form"), known)
    sure = F.coalesce(F.col("form") == 1, F.lit(False))
    return (judged.withColumn("probability", F.when(sure, 1.0).otherwise(F.col("probability")))
            .withColumn("is_secret", F.col("probability") >= 0.5).drop("form"))


def redact(docs: DataFrame, labelled: DataFrame | None = None, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with ``mark`` in place of every secret; other text and columns stay as they are."""
    name = next(n for n in ("_spans" + "_" * i for i in range(len(docs.columns) + 1)) if n not in docs.columns)
    spans = (scan(docs, labelled).where("is_secret")
             .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", F.length("value").alias("n")))).alias(name)))
    kept = F.expr("""transform(sequence(0, size(_spans)), i -> substring(text,
        cast(if(i = 0, 0, _spans[greatest(i - 1, 0)].start + _spans[greatest(i - 1, 0)].n) + 1 as int),
        cast(if(i = size(_spans), length(text), _spans[least(i, size(_spans) - 1)].start)
             - if(i = 0, 0, _spans[greatest(i - 1, 0)].start + _spans[greatest(i - 1, 0)].n) as int)))""".replace("_spans", name))
    return (docs.join(spans, "doc_id", "left")
            .withColumn("text", F.when(F.col(name).isNull(), F.col("text")).otherwise(F.array_join(kept, mark)))
            .select(*docs.columns))
