"""Label values stored in the tables and used in dashboard filters."""

# Invoice type.
SALE = "venta"
PURCHASE = "compra"

# Processing status of an invoice file.
PROCESSED = "procesado"
DUPLICATE = "duplicado"
FAILED = "error"

# Work shifts.
MORNING = "Matutino"
AFTERNOON = "Vespertino"
NIGHT = "Nocturno"

# Status of a stock balance, from best to worst.
STOCK_NORMAL = "Normal"
STOCK_LOW = "Alerta"
STOCK_NEGATIVE = "Critico"

# Severity of a stock alert, from least to most urgent.
ALERT_INFORMATION = "Información"
ALERT_WARNING = "Advertencia"
ALERT_CRITICAL = "Crítico"
ALERT_NEGATIVE = "Error"

# Alert notification channels.
SYSTEM_LOG = "Log sistema"
EMAIL = "Email"
SMS = "SMS"
URGENT_CALL = "Alerta urgente"

# Direction and severity of a volume anomaly.
PEAK = "alta"
SLUMP = "baja"
MODERATE = "moderada"
HIGH = "alta"
EXTREME = "extrema"

# Forecast row type.
HISTORY = "historico"
PREDICTION = "prediccion"

# Change type that a write applied to a key.
INSERTED = "insertado"
UPDATED = "actualizado"
DELETED = "eliminado"

# Names of the nightly run and its stages in the run log and heartbeat table.
NIGHTLY_RUN = "pipeline_completo"
ROLLUPS_STAGE = "actualizar_agregaciones"
DAILY_SALES_STAGE = "actualizar_ventas_diarias"
WEEKLY_PURCHASES_STAGE = "actualizar_compras_periodo"
INVENTORY_STAGE = "calcular_inventario"

# Status of a job in the run log, and of a process in the heartbeat table.
RUN_SUCCEEDED = "exitoso"
RUN_WARNED = "warning"
RUN_FAILED = "error"
ACTIVE = "activo"
