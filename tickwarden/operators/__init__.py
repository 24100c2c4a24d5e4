"""DataFrame -> DataFrame operators: normalisation, quality, routing, serving, bars,
calendars, monitoring and audits."""
