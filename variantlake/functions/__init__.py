"""Column expressions for strings, IDs, MAF records, FHIR JSON, codecs, ciphers and variants."""
