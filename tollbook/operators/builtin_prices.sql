-- Gas charged for one use of each priced builtin.
SELECT * FROM (VALUES
    ('pedersen_builtin', 0.32),
    ('range_check_builtin', 0.16),
    ('bitwise_builtin', 0.64),
    ('poseidon_builtin', 0.32),
    ('ecdsa_builtin', 20.48),
    ('ec_op_builtin', 10.24),
    ('keccak_builtin', 20.48)
) AS prices (builtin, price)
