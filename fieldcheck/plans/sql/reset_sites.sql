-- Test rows left after removing the reset site's tests.
SELECT test_id, site FROM sensor_tests WHERE site <> 'Redan 4'
