struct_pack(
    event_id := doc ->> 'event_id',
    chip_id := doc ->> 'chip_id',
    chip_type := doc ->> 'chip_type',
    fab := doc ->> 'fab',
    test_type := doc ->> 'test_type',
    measurement := CASE
        WHEN json_type(doc, 'measurement') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             OR (doc ->> 'measurement') IN ('NaN', 'Infinity', '-Infinity')
        THEN (doc ->> 'measurement')::DOUBLE
    END,
    passed := CASE WHEN json_type(doc, 'passed') = 'BOOLEAN' THEN (doc ->> 'passed')::BOOLEAN END,
    "timestamp" := doc ->> 'timestamp',
    operator_id := doc ->> 'operator_id'
)
