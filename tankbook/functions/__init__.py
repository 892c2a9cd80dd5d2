"""Business rules as column expressions. All except the XML parser run entirely in the JVM."""
