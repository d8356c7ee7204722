import pytest
from pyspark.sql import functions as F

from shoplens.llm import jobs, language

WORDS = {"en": "the and of that with which have this from they would there their about", "fr": "les des une dans que pour qui avec sont nous mais être",
         "de": "der die und nicht mit auch eine werden sich über für noch"}


@pytest.fixture(scope="module")
def docs(spark):
    rows = []
    for i in range(300):
        lang = ("en", "fr", "de")[i % 3]
        words = WORDS[lang].split()
        text = " ".join(words[(i * k + k) % len(words)] for k in range(1, 40))
        rows.append((i, text, "en-US" if i % 10 == 0 else lang, f"www.site{i % 3}.example.{('com', 'fr', 'de')[i % 3]}"))
    rows += [(900, None, "en", "a"), (901, "", None, None), (902, "123 *** 77", "en", "a"), (903, "Жук и ёж пошли гулять в лесу ночью " * 3, "en", "a"),
             (904, "la", None, "www.site1.example.fr"), (905, "sich", None, None), (906, "the " * 50_000, "en", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("language", F.lit("x"))


def test_text_beats_a_wrong_declaration(docs):
    got = {r.doc_id: r for r in language.identify(docs, keep=("doc_id",)).collect()}
    assert len(got) == docs.count()
    assert all(got[i].language == ("en", "fr", "de")[i % 3] and got[i].accepted for i in range(300))
    assert {i for i, r in got.items() if not r.accepted} == {900, 901, 902, 903}
    assert (got[904].language, got[905].language, got[906].language) == ("fr", "de", "en")


def test_rare_languages_stay_in_a_large_table(spark):
    rows = [(i, "მე და შენ მივდივართ ტყეში ღამით რომ ვნახოთ მთვარე " * 3, "ka", "a.example.com") for i in range(25)]
    rows += [(i, "ես և դու գնում ենք անտառ գիշերը որ տեսնենք լուսինը " * 3, None if i == 32 else "hy", "b.example.com") for i in range(30, 33)]
    many = spark.range(100, 40_100).selectExpr("id", "'the and of that with which have this from they would there'", "'en'", "'www.example.com'")
    found = language.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").union(many), keep=("doc_id",))
    assert {(r.doc_id, r.language, r.accepted) for r in found.where("doc_id < 100").collect()} == {
        (i, "ka" if i < 30 else "hy", True) for i in (*range(25), 30, 31, 32)}


def test_only_rejected_documents_go(docs):
    left = language.accepted_documents(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in docs.select("doc_id").collect()} - {r.doc_id for r in left.collect()} == {900, 901, 902, 903}
    assert language.accepted_documents(docs.limit(0)).count() == 0


def test_accuracy_on_documents(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    found = jobs.document_languages(spark, path).join(spark.read.parquet(f"{path}/documents.parquet"), "doc_id")
    right, kept, n = found.agg(F.avg((F.col("language") == F.col("lang")).cast("int")), F.avg(F.col("kept").cast("int")), F.count("*")).first()
    assert right > 0.97 and kept > 0.97 and n >= 200
