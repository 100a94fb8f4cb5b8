SELECT * FROM passenger_manifest
