"""Incidents, record versions and diagnoses against images, with expected rows. All rows are made up for the tests."""

import datetime as dt

from wardline.operators import alerts
from wardline.operators.store import BatchedRecords
from wardline.plans import evaluation


def day(n):
    return dt.datetime(2025, 3, n)


def test_a_lasting_fault_is_one_incident(spark):
    runs = [("a", day(1), "success"), ("b", day(2), "failed"), ("c", day(3), "failed"), ("e", day(4), "success"),
            ("d", day(4), "failed"), ("f", None, "running"), ("g", day(6), "failed")]
    quality = [(10, "images", 0.5, day(1)), (9, "images", 0.1, day(2)), (11, "patients", 0.2, day(1)), (12, "patients", 0.3, day(1))]
    found = alerts.incidents(spark.createDataFrame(runs, "id string, finished_at timestamp, status string"),
                             spark.createDataFrame(quality, "snapshot_id long, dimension string, rejection_rate double, recorded_at timestamp"))
    assert {tuple(r)[2:] for r in found.collect()} == {
        (None, "b", day(2), day(4), day(4), 3), (None, "g", day(6), day(6), None, 1),
        ("images", "10", day(1), day(1), day(2), 1), ("patients", "11", day(1), day(1), None, 2)}


def test_equal_records_begin_no_version(spark):
    sent = [("Ana", "A+"), ("Ana", "A+"), ("Ana María", "O+"), ("Ana", "A+"), ("Ana", "A+")]
    patients = [("HOSP-000001", name, "1980-01-02", "F", blood, f"inbox/b{i}/patients.csv", day(i + 1)) for i, (name, blood) in enumerate(sent)]
    admissions = [(*["x"] * 7, f"inbox/b{i}/admissions.csv", day(i + 1)) for i in range(5)]
    columns = "external_id string, name string, birth_date string, gender string, blood_type string, source_file string, file_arrived_at timestamp"
    stays = "patient_external_id string, admission_date string, discharge_date string, department string, diagnosis_code string, diagnosis_description string, status string, source_file string, file_arrived_at timestamp"
    records = BatchedRecords(spark.createDataFrame(patients, columns), spark.createDataFrame(admissions, stays))
    got = [(r.version, r.name, r.valid_from, r.valid_to, r.changed_fields) for r in records.patient_versions().orderBy("version").collect()]
    assert got == [(1, "Ana", day(1), day(3), []), (2, "Ana María", day(3), day(4), ["name", "blood_type"]),
                   (3, "Ana", day(4), None, ["name", "blood_type"])]


def test_repeated_admissions_do_not_multiply_radiographs(spark):
    images = [("p1", "Normal"), ("p1", "Normal"), ("p1", "COVID-19"), ("p2", "Normal"), ("p3", "Pneumonia")]
    stays = [("p1", "COVID-19"), ("p1", "COVID-19"), ("p1", "Other"), ("p2", "Other")]
    got = evaluation.against_diagnoses(spark.createDataFrame(images, "patient_external_id string, predicted_class string"),
                                       spark.createDataFrame(stays, "patient_external_id string, diagnosis_category string"))
    assert {tuple(r) for r in got.collect()} == {
        ("COVID-19", "Normal", 2, 1, 2 / 3), ("COVID-19", "COVID-19", 1, 1, 1 / 3), ("Other", "Normal", 3, 2, 0.75),
        ("Other", "COVID-19", 1, 1, 0.25), ("none", "Pneumonia", 1, 1, 1.0)}
