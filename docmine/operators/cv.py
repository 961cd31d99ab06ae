"""CV mining: contacts, profile links, skills and education lines from document text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmine.functions.text import flatten_newlines, strip

# The 22 skills looked for in a CV, in the order they are reported.
SKILLS = [
    "Python", "Java", "C", "C++", "R", "SQL", "NoSQL", "MongoDB", "MySQL",
    "Spark", "Hadoop", "Hive", "Scikit-learn", "Pandas", "Power BI", "React",
    "Node.js", "Symfony", "Flutter", "Android", "Azure", "Linux",
]

# A line about education names a degree, the way to one, or a university, in French or English.
EDUCATION = r"(?iU)\b(?:bac(?:calaur|helor)|degree|dipl[oô]m|doctorat|licence|mast(?:er|ère)|cycle \p{L}|universit)"

EMAIL = r"(?U)\w[\w.+-]*@\w[\w.-]*\w"
# Eight digits after the country code, which may stand in brackets; any of space . - / between them.
PHONE = r"\(?\+216\)?(?:[ .\-/]{0,2}\d){8}(?!\d)"
LINKEDIN = r"https?://(?:\w+\.)?linkedin\.com/in/[\w%./-]*[\w%/-]"
GITHUB = r"https?://(?:\w+\.)?github\.com/[\w./-]*[\w/-]"


def first_match(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 0), F.lit(""))


def whole_word_pattern(term: str) -> str:
    """``term`` ignoring case, with no letter, digit, '+', '#' or '.'+letter touching it."""
    return (r"(?iU)(?<![\p{L}\p{Nd}+#.])\Q" + term + r"\E(?![\p{L}\p{Nd}+#])(?!\.\p{L})")


def skill_tags(text: Column, mode: str = "substring", terms: list[str] = SKILLS) -> Column:
    """Skills occurring in ``text`` in list order.

    ``substring`` (any occurrence, case ignored: 'Java' also matches 'JavaScript') or
    ``token`` (whole words only). Every pattern is a literal compiled once per task.
    """
    if mode == "substring":
        lowered = F.lower(text)
        hits = [F.when(lowered.contains(t.lower()), F.lit(t)) for t in terms]
    elif mode == "token":
        hits = [F.when(text.rlike(whole_word_pattern(t)), F.lit(t)) for t in terms]
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return F.array_compact(F.array(*hits))


def education_lines(text: Column, n: int = 3, pattern: str = EDUCATION) -> Column:
    """First ``n`` stripped lines that match ``pattern``."""
    return F.slice(F.transform(F.filter(F.split(text, "\n"), lambda line: line.rlike(pattern)), strip), 1, n)


def cv_profiles(texts: DataFrame) -> DataFrame:
    """One row per CV: file, first e-mail, +216 phone, LinkedIn and GitHub URLs, skills
    (substring mode, ``, ``-joined), three education lines (`` | ``-joined) and the text
    on one line. ``texts`` has ``path, text, error``; an unreadable file keeps its row with
    ``Erreur: <message>`` as its text."""
    t = F.col("text")
    ok = F.col("error").isNull()
    return texts.select(
        F.col("path").alias("Fichier"),
        F.when(ok, first_match(t, EMAIL)).alias("Email"),
        F.when(ok, first_match(t, PHONE)).alias("Téléphone"),
        F.when(ok, first_match(t, LINKEDIN)).alias("LinkedIn"),
        F.when(ok, first_match(t, GITHUB)).alias("GitHub"),
        F.when(ok, F.array_join(skill_tags(t), ", ")).alias("Compétences"),
        F.when(ok, F.array_join(education_lines(t), " | ")).alias("Formations"),
        F.when(ok, flatten_newlines(t)).otherwise(F.concat(F.lit("Erreur: "), F.col("error")))
         .alias("Texte_Complet"),
    )


def cv_skill_tags(texts: DataFrame) -> DataFrame:
    """``(Fichier, skills)``: whole-word skills of each readable CV, in list order."""
    return (texts.where(F.col("error").isNull())
            .select(F.col("path").alias("Fichier"), skill_tags(F.col("text"), "token").alias("skills")))


def duplicate_candidates(profiles: DataFrame) -> DataFrame:
    """CV documents that belong to the same candidate, linked by e-mail or phone number.

    ``profiles`` has ``Fichier, Email, Téléphone`` (as ``cv_profiles`` gives). Documents
    and contacts (e-mail in lower case, phone as its digits) form a graph; documents of
    one connected component are one candidate, even when only a chain of shared contacts
    links them. One row per document of a candidate with two or more documents:
    ``candidate`` (its smallest document path), ``n_documents`` and the document's own
    contacts. The output has no per-candidate lists, so a contact shared by very many
    documents costs rows, never one oversized value.
    """
    from docmine.operators.graph import connected_components

    email = F.nullif(F.lower(F.trim(F.col("Email"))), F.lit(""))
    phone = F.nullif(F.regexp_replace(F.col("Téléphone"), r"[^0-9]", ""), F.lit(""))
    links = profiles.select(F.concat(F.lit("d"), F.col("Fichier")).alias("src"),
                            F.concat(F.lit("e"), email).alias("e"), F.concat(F.lit("t"), phone).alias("t"))
    edges = (links.select("src", F.col("e").alias("dst"))
             .unionByName(links.select("src", F.col("t").alias("dst")))
             .where(F.col("dst").isNotNull()))
    documents = (connected_components(edges).where(F.col("node").startswith("d"))
                 .select(F.expr("substring(node, 2)").alias("Fichier"), "component"))
    sizes = (documents.groupBy("component")
             .agg(F.count(F.lit(1)).alias("n_documents"), F.min("Fichier").alias("candidate"))
             .where(F.col("n_documents") >= 2))
    return (documents.join(sizes, "component")
            .join(profiles.select("Fichier", "Email", "Téléphone"), "Fichier")
            .select("candidate", "Fichier", "n_documents", "Email", "Téléphone"))
