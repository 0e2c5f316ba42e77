"""Incoming CSV files: reading by column names, and the inbox stream over real files.

The CSV rows below are made up for the tests.
"""

import os
import tempfile

import pytest
from wardline.sources.intake import MissingColumnsError, read_intake_csv

PATIENTS = ("blood_type,external_id,name,birth_date,gender,extra\n"
            "A+,HOSP-000001, Ana ,1990-01-01,F,x\n"
            "B+,HOSP-000002,Bea,1985-02-30,F,y\n"
            "O-,bad,Eva,1990-01-01,F,z\n")
ADMISSIONS = ("patient_external_id,admission_date,discharge_date,department,diagnosis_code,"
              "diagnosis_description,status\n"
              "HOSP-000001,2024-01-01,,ICU,U07.1,covid,admitted\n"
              "HOSP-000009,2024-01-02,,ICU,J18.9,pneumonia,admitted\n")


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_read_by_names_keeps_rows_and_file(spark):
    folder = tempfile.mkdtemp(prefix="wardline-csv-", dir="/tmp")
    write(f"{folder}/b1/patients.csv", PATIENTS)
    df = read_intake_csv(spark, f"{folder}/b1/patients.csv", "patients")
    assert df.columns[:5] == ["external_id", "name", "birth_date", "gender", "blood_type"]
    rows = df.collect()
    assert len(rows) == 3 and rows[0].name == " Ana " and rows[0].source_file.endswith("b1/patients.csv")
    write(f"{folder}/b2/patients.csv", "external_id,name\nHOSP-000001,Ana\n")
    with pytest.raises(MissingColumnsError):
        read_intake_csv(spark, f"{folder}/b2/patients.csv", "patients")
