from tessera.functions.payload import canonical_payload


def test_numbers_are_compared_by_value(spark):
    def canonical(*texts):
        return [r[0] for r in spark.createDataFrame([(t,) for t in texts], "p string").select(canonical_payload("p")).collect()]

    assert len(set(canonical('{"a":100,"b":1.5}', '{"b": 1.50, "a": 100.0}', '{"a":1e2,"b":15e-1}'))) == 1
    assert len(set(canonical('{"a":100}', '{"a":"100"}', '{"a":"100.0"}', '{"a":"\\":100.0,"}', '{"a":"\\":100,"}', "no json"))) == 6
