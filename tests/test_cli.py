from datetime import date
from fractions import Fraction

from tallystar import cli
from tests.rows import values


def test_options_are_parsed_as_job_parameter_types():
    def parse(command):
        return cli.build_parser().parse_args([*command.split(), "--source", "s"])

    assert parse("recommend-products --cutoff 2019-01-01").cutoff == date(2019, 1, 1)
    assert parse("sample-orders-with-lines --share 1/8").share == Fraction(1, 8)
    assert parse("stream-order-state --files-per-batch 2").files_per_batch == 2
    assert parse("build-star-schema --enlarged").enlarged
    assert "sales-by-category" in cli.build_parser().format_help()
