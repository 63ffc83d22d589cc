"""Staffing allocation: invariants of the seat assignment on real and odd data."""

from __future__ import annotations

import pytest

from firmlens.operators import allocation


def test_no_seat_stays_open_while_someone_suitable_is_free(spark):
    # Invented people of one title, least loaded first: a, b, c, d. Both a and b are on project 1, and c is on project 2.
    people = spark.createDataFrame([(x, 3, i, None) for i, x in enumerate("abcd")], "ConsultantID string, TitleID bigint, ActiveCount bigint, LastProjectDate date")
    members = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "a"), (3, "b"), (3, "c"), (3, "d")], "ProjectID bigint, ConsultantID string")
    seats = spark.createDataFrame([(1, 3, 1, 1), (1, 3, 2, 1), (2, 3, 1, 3), (2, 3, 2, 3), (2, 3, 3, 3), (3, 3, 1, 1)], "ProjectID bigint, TitleID bigint, Seat int, Open int")
    filled = {(r.ProjectID, r.ConsultantID) for r in allocation.fill_seats(seats, people, members).collect()}
    assert filled == {(1, "c"), (2, "a"), (2, "b"), (2, "d")}
    assert allocation.fill_seats(seats.limit(0), people, members).count() == 0


def test_projects_without_a_manager_get_one(spark):
    # Invented senior people: x has two free slots, y one.
    people = spark.createDataFrame([("x", 4, 2, None), ("y", 4, 3, None), ("z", 2, 0, None)], "ConsultantID string, TitleID bigint, ActiveCount bigint, LastProjectDate date")
    waiting = spark.createDataFrame([(1,), (2,), (3,), (4,)], "ProjectID bigint")
    found = {r.ProjectID: r.ManagerID for r in allocation._new_managers(waiting, people).collect()}
    assert found == {1: "x", 2: "x", 3: "y"}
