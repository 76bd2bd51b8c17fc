"""``DataFrame -> DataFrame`` operators for the claim-screening jobs."""
