"""Subject templates over subjects made up for the test."""

from pyspark.sql import functions as F

from lurekit.operators import templates

NAMES = "Ada Ben Cleo Dov Eli Fay Gus Hal Ida Jon Kim Leo Mia Ned Ola Pia".split()
SUBJECTS = (
    [f"Invoice {i} for {n} is overdue" for i, n in enumerate(NAMES)]
    + [f"RE: {n}, your parcel from {m} waits" for n, m in zip(NAMES, reversed(NAMES))]
    + ["Verify now", "FW: verify  NOW", "[EXTERNAL] RE: Verify now"]
    + [None, "", " \t", "RE: ", "Alone", "12345"]
)


def test_planted_templates_are_found_whatever_the_partitioning(spark):
    rows = spark.createDataFrame([(s, i % 2, None) for i, s in enumerate(SUBJECTS)], "subject string, label int, received_at timestamp")
    told = []
    for mail in (rows.coalesce(1), rows.repartition(7), rows.orderBy(F.desc("subject"))):
        told.append({r.template: (r.n_messages, r.n_phishing, r.n_subjects) for r in templates.find_templates(mail).collect()})
    assert told[0] == told[1] == told[2] == {"invoice <*> for <*> is overdue": (16, 8, 16), "<*> your parcel from <*> waits": (16, 8, 16), "verify now": (3, 1, 3)}
    assert templates.find_templates(rows.limit(0)).count() == 0


def test_a_common_word_stays_beside_varying_ones(spark):
    subjects = [f"Notice for {n}" for n in NAMES] + ["Notice for staff"] * 5
    rows = spark.createDataFrame([(s, 1, None) for s in subjects], "subject string, label int, received_at timestamp")
    assert {r.template: r.n_messages for r in templates.find_templates(rows).collect()} == {"notice for <*>": 16, "notice for staff": 5}
