"""Factories for synthetic source rows, with defaults that each test can override."""

from duebook import codes
from tests.support import make_payload


def application(application_id, **changes):
    defaults = {
        "user_id": 1,
        "business_type": 40,
        "product_code": 4040,
        "state": 350,
        "credit_type": 10,
        "channel": 300,
    }
    return {
        "application_id": application_id,
        **defaults,
        "created_at": "2018-01-01",
        **changes,
    }


def make_loan(order_id, **changes):
    defaults = {
        "user_id": 1,
        "snapshot_date": "2018-08-01",
        "booked_on": "2018-02-01",
        "order_type": 100,
        "dpd": 0,
    }
    return {
        "order_id": order_id,
        **defaults,
        "principal_cents": 10_000,
        "outstanding_cents": 10_000,
        **changes,
    }


def make_order(order_id, **changes):
    defaults = {
        "user_id": 1,
        "created_at": "2018-07-10",
        "amount_cents": 100,
        "state": 350,
        "product_line": 202013,
    }
    return {"order_id": order_id, **defaults, **changes}


def instalment(order_id, **changes):
    defaults = {
        "user_id": 1,
        "created_at": "2018-07-10",
        "principal_cents": 10_000,
        "outstanding_cents": 100,
        "dpd": 0,
    }
    return {"order_id": order_id, **defaults, **changes}


def customer(user_id, **changes):
    return {
        "user_id": user_id,
        "manager_id": 7,
        "user_type": 220,
        "base_auth_at": "2018-01-01",
        **changes,
    }


def make_credit_check(decision_id, user_id, hits, log_date="2018-05-01"):
    payload = make_payload(**{codes.HITS_3M: hits, codes.HITS_12M: hits})
    return {
        "decision_id": decision_id,
        "user_id": user_id,
        "log_date": log_date,
        "scene": 231050,
        "payload": payload,
    }
