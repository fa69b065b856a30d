"""Column expressions shared by the operators: time parsing and bucketing,
station text normalisation and the taxi grid."""
