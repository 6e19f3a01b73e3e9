"""Input schemas, schema-checked reading and safe publishing of result tables."""
