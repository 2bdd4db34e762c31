"""Builders for small made-up person records used by the unit tests."""

import datetime as dt

from rosterkit.schema import API_RESPONSES, PERSON_RECORDS, PERSONS

LANDED = dt.datetime(2024, 3, 1, 12, 0, 0)


def address(street="1 Main St", city="Springfield", country="Germany", id=1, **extra):
    base = {"id": id, "street": street, "streetName": "Main St", "buildingNumber": "1",
            "city": city, "zipcode": "12345", "country": country, "country_code": "DE",
            "latitude": 1.5, "longitude": 2.5}
    base.update(extra)
    return base


def record(seq, firstname="Anna", lastname="Smith", email="anna@mail.example",
           phone="+1 555", birthday="1990-01-01", addr="default", source_file="f1",
           id=1, gender="female", website="http://w.example", image="http://i.example",
           landed_at=LANDED):
    a = address() if addr == "default" else addr
    return {"record_seq": seq, "source_file": source_file, "row_no": int(seq % 1000),
            "landed_at": landed_at, "id": id, "firstname": firstname, "lastname": lastname,
            "email": email, "phone": phone, "birthday": birthday, "gender": gender,
            "website": website, "image": image, "address": a}


def records_df(spark, rows):
    return spark.createDataFrame(rows, PERSON_RECORDS)


def person(id, country="Germany", age_group="[30-39]", provider="gmail.com", city="Springfield"):
    row = {c.name: "****" for c in PERSONS.fields}
    row.update({"id": id, "city": city, "country": country, "age_group": age_group,
                "email_provider": provider,
                "email": None if provider is None else "****@" + provider})
    return row


def persons_df(spark, rows):
    return spark.createDataFrame(rows, PERSONS)


def response(response_id, body, run_id=1, chunk_no=0, status=200, attempt=1,
             requested=2, fetched_at=LANDED):
    return {"response_id": response_id, "run_id": run_id, "chunk_no": chunk_no,
            "attempt": attempt, "requested_quantity": requested, "status_code": status,
            "fetched_at": fetched_at, "body": body}


def responses_df(spark, rows):
    return spark.createDataFrame(rows, API_RESPONSES)
