"""Pages without what repeats across their site. All pages are made up for the test."""

from quayside.operators.repeats import repeated_blocks, site_blocks, summaries_without_repeats


def html(*blocks):
    return "<html><body><div>" + "".join(f"<p>{b}</p>" for b in blocks) + "</div></body></html>"


def test_boilerplate_goes_and_own_text_stays(spark):
    pages = [(f"https://A.example/{i}", html("Sign in to your account", f"Own text of page {i}", "short", f"Own text of page {i}", "Terms of use"))
             for i in range(20)]
    pages += [("https://a.example/x", html("On two pages only", "Terms of use")), ("https://a.example/y", html("On two pages only")),
              ("https://alone.example/", html("Sign in to your account", "Terms of use", "x" * 3000)), ("https://a.example/z", "no markup"),
              ("https://a.example/empty", "")]
    sites = site_blocks(spark.createDataFrame(pages, "url string, html string").repartition(3))
    repeated = repeated_blocks(sites)
    assert {tuple(r) for r in repeated.collect()} == {
        ("a.example", "Sign in to your account", 20), ("a.example", "short", 20), ("a.example", "Terms of use", 21)}
    found = {r["url"]: (r["summary"], r["repeated_blocks"]) for r in summaries_without_repeats(sites, repeated).collect()}
    assert len(found) == len(pages)
    assert all(found[f"https://A.example/{i}"] == (f"Own text of page {i}", 3) for i in range(20))
    assert found["https://a.example/x"] == ("On two pages only", 1) and found["https://a.example/y"] == ("On two pages only", 0)
    assert found["https://alone.example/"] == (("Sign in to your account Terms of use " + "x" * 3000)[:2000], 0)
    assert found["https://a.example/z"] == ("", 0) and found["https://a.example/empty"] == ("", 0)


def test_rare_blocks_of_a_large_site_stay(spark):
    pages = [(f"https://a.example/{i}", html(f"Text number {i}", *["Seen on three pages"] * (i < 3))) for i in range(61)]
    sites = site_blocks(spark.createDataFrame(pages, "url string, html string"))
    assert repeated_blocks(sites).count() == 0
    assert repeated_blocks(sites.where("url < 'https://a.example/6' or url = 'https://a.example/7'")).count() == 1
