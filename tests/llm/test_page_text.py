"""Main text of awkward pages: wrappers with telling names, loose text, teasers, broken markup."""

import time

import pytest

from strata.llm.html_text import main_text

LONG = ("Some longer words make a sentence here. " * 12).strip()


@pytest.mark.parametrize("name", ["has-sidebar", "no-sidebar", "page with-ads", "main-search"])
def test_wrappers_are_not_taken_for_menus(name):
    page = f'<body><div class="{name}"><p>{LONG}</p><p>{LONG}</p><div class="sidebar">Elsewhere</div></div><div id="site-nav"><a>Menu</a></div>'
    assert main_text(page) == f"{LONG}\n\n{LONG}"


def test_text_around_a_quote_stays():
    lines = "<br>".join([LONG] * 6)
    page = f"<body><div>{lines}<blockquote>{f'<p>{LONG[:250]}</p>' * 4}</blockquote>{LONG} <b>end</b></div>"
    text = main_text(page).split("\n\n")
    assert text == [" ".join([LONG] * 6), *[LONG[:250].strip()] * 4, f"{LONG} end"]


def test_teasers_are_not_main_text():
    teaser = "<article><a href=x>Read this too</a></article>"
    assert main_text(f"<body>{teaser}<article><p>{LONG}</p><p>{LONG}</p></article>{teaser}") == f"{LONG}\n\n{LONG}"


BROKEN = {"tags": "<a ", "quotes": '<a title="x> b ', "apostrophes": "<a x='>", "ends": "<div></p></b>", "cells": "<div><td>", "menus": "<nav></b>"}


@pytest.mark.parametrize("name", BROKEN)
def test_broken_pages_take_linear_time(name):
    def seconds(size: int) -> float:
        page = BROKEN[name] * (size // len(BROKEN[name]))
        start = time.process_time()
        main_text(page)
        return time.process_time() - start

    seconds(10_000)
    assert seconds(800_000) < 0.5 + 20 * max(seconds(100_000), 0.02)
