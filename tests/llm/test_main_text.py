"""Main text of pages with markup as it is found on real sites. All pages are made up for the tests."""

import time

import pytest

from chronoledger.llm.main_text import extracted, main_text

STORY = "The story of the town is that it was in the valley, and the people of the town were happy with it."
CHINESE = "这是一个关于城市历史的长篇文章，讲述了许多年来人们的生活和工作。"


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (f"<article><p>{STORY}</p><svg class=icon /><p>After it.</p></article>", [STORY, "After it."]),
        (f"<article><p>{STORY}</p><svg><text>no</text></svg><p>After it.</p></article>", [STORY, "After it."]),
        (f"<article><p data-x=it's>{STORY}</p><p>Isn't it?</p></article>", [STORY, "Isn't it?"]),
        (f'<article><p title="abc>{STORY}</p><p class="x">More.</p></article>', [STORY, "More."]),
        (f'<article><p title="abc>{STORY}</p><p>More.</p></article>', [STORY, "More."]),
        (f'<article><p title="a > b">{STORY}</p></article>', [STORY]),
        (f'<article><p title="a"class="b">{STORY}</p></article>', [STORY]),
        (f"<!DOCTYPE html><!-- <p>no</p> --><!--><p>{STORY} 1 < 2 &amp;&nbsp;3</p></p", [f"{STORY} 1 < 2 & 3"]),
        (f"<p>{STORY}<iframe src=x></p><p>{STORY}</p>", [STORY, STORY]),
        (f"<p>{STORY}</p><script>if (a < b) x = '</p>'; // never closed", [STORY]),
        (
            f"<article><h2><a href=x>A linked headline</a></h2><p>{STORY}</p>"
            "<ul><li><a href=y>A linked item</a></li><li>A plain item</li></ul></article>",
            ["A linked headline", STORY, "A linked item", "A plain item"],
        ),
        (f"<nav><a href=/>首页</a></nav><div><p>{CHINESE}</p></div><footer>版权所有</footer>", [CHINESE]),
        ("<nav><a href=/>Home</a></nav><p>A short page.</p>", ["A short page."]),
        ("<nav><a href=/>Home</a></nav>", []),
        ("", []),
        (None, []),
    ],
)
def test_markup_found_on_real_pages(page, expected):
    assert main_text(page) == "\n".join(expected)


@pytest.mark.parametrize(
    "part", ["<a", "<a ", '<a b="', "<a b='\"", '<a b="x>y" ', "<svg ", "</svg ", "<!--", "<", "<p class=layout", "<p class='has-"]
)
@pytest.mark.parametrize("end", ["", ">"])
def test_time_grows_with_the_length_of_a_page_only(part, end):
    page = part * (1_000_000 // len(part)) + end
    start = time.process_time()
    main_text(page)
    assert time.process_time() - start < 5


def test_repeated_null_and_no_pages(spark):
    page = f"<p>{STORY}</p>"
    pages = spark.createDataFrame([(1, page), (1, page), (2, None)], "page_id int, html string")
    rows = pages.select("page_id", extracted(pages.html).alias("text")).orderBy("page_id").collect()
    assert [tuple(row) for row in rows] == [(1, STORY), (1, STORY), (2, "")]
    assert pages.limit(0).select(extracted(pages.html)).count() == 0
