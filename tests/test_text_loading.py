"""Text with bad lines becomes typed tables and a quarantine that names the reasons."""

from skarv.plans import text_inputs


def test_bad_lines_are_set_aside(spark, tmp_path):
    """Invented lines, some deliberately broken."""
    point, known = ",".join(["1.5"] * 68), ",".join(["2"] * 16)
    given = {
        "points": [f"1,{point}", f"1,{point}", "2", f"3,{point},1", f"4,{point[:-3]}", f"x,{point}", f"5,{point}\r", ""],
        "labeled_points": [f"1\t{known}", f"0\t{known[:-1]}-3.5", f"2\t{known}", f"\t{known}", "1", f"1\t{known},"],
        "vertices": ["a", "b", "a", "b ", ""],
        "edges": ["a\tb", "a\tb", "b\ta", "a\tc", "b \ta", "a", "\ta"],
    }
    for source, lines in given.items():
        (tmp_path / "text" / source).mkdir(parents=True)
        (tmp_path / "text" / source / "part.txt").write_text("".join(f"{line}\n" for line in lines), newline="")
    got = text_inputs.load_lines(spark, str(tmp_path / "text"), str(tmp_path / "out"))
    assert {r.source: tuple(r)[1:] for r in got.collect()} == {
        "points": (8, 5, 3, 3 * 68 * 1.5), "labeled_points": (6, 4, 2, 32 + 30 - 3.5),
        "vertices": (5, 0, 4, None), "edges": (7, 2, 4, None)}
    reasons = {source: sorted(r.reason for r in spark.read.parquet(f"{tmp_path}/out/rejected/{source}").collect())
               for source in given}
    assert reasons == {
        "points": ["no id", "no id", "not 68 values", "not 68 values", "not a number"],
        "labeled_points": ["label isn't 0 or 1", "label isn't 0 or 1", "not 16 values", "not 16 values"],
        "vertices": [], "edges": ["no tab", "unlisted vertex"]}
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/out/edges").collect()} == {
        ("a", "b"), ("b", "a"), ("b ", "a"), ("", "a")}
