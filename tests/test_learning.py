from pyspark.sql import functions as F

from docmine.operators import learning
from docmine.plans import learning as plans


def test_layout_classifier_held_out_accuracy(spark, data_root):
    r = plans.page_layout_classifier(spark, f"{data_root}/sf0.01")
    held = r.where("held_out").select((F.col("rule_layout") == F.col("predicted_layout")).cast("int").alias("ok"))
    n, ok = held.agg(F.count("ok"), F.sum("ok")).first()
    assert n > 100 and ok / n >= 0.9
    assert r.count() == r.select("path", "modified", "page_index").distinct().count()


def test_rule_layouts_on_invented_pages(spark):
    # invented page texts for the test
    pages = [("", "blank"), ("Fournisseur: X\n| Réf. | Désignation | Qté |\nAB-1 X 1 1,000 1,000 19 %", "invoice"),
             ("Facture N° A22-1\nHonoraires mai 2022\nSoit HT: 1 000,000", "service_invoice"),
             ("Amel TEST\nEmail : a@b.example\nCompétences : Python", "cv"), ("^I;l }I'== ]='_. *-", "junk")]
    df = spark.createDataFrame(pages, ["text", "want"])
    got = [(r.want, r.got) for r in df.select("want", learning.rule_layout(F.col("text")).alias("got")).collect()]
    assert all(w == g for w, g in got), got


def test_pages_are_scored_by_the_features_counted_for_training(spark):
    # invented page texts for the test
    texts = ["| Réf. | Désignation | Qté |", "Honoraires\nSoit HT: 1 000,000", None, "^I;l }I'== ]='_. *-",
             "Amel TEST\nEmail : a@b.example\nCompétences : Python"]
    pages = spark.createDataFrame([(k, texts[k % 5]) for k in range(50)], "page int, text string")
    found = learning.classify_pages(pages, ["page"])
    assert "text#" not in found._jdf.queryExecution().executedPlan().toString()
    assert all(r.rule_layout == r.predicted_layout for r in found.collect()) and found.count() == 50


def test_skill_clusters_cover_every_cv_and_repeat(spark, data_root):
    folder = f"{data_root}/sf0.01"
    a = {r.Fichier: (r.cluster, tuple(r.skills)) for r in plans.cv_skill_clusters(spark, folder).collect()}
    b = {r.Fichier: (r.cluster, tuple(r.skills)) for r in plans.cv_skill_clusters(spark, folder).collect()}
    assert a == b and len(a) > 0
    by_profile = {}
    for cluster, skills in a.values():
        by_profile.setdefault(skills, set()).add(cluster)
    assert all(len(c) == 1 for c in by_profile.values())
