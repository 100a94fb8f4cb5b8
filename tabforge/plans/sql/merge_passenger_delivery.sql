SELECT DISTINCT * FROM passenger_manifest
