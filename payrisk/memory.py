"""Release freed memory to the OS. Allocators retain it for reuse, but it still counts towards a container's limit."""

from __future__ import annotations

import ctypes
import sys
from contextlib import suppress

import pyarrow as pa
from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaClass
from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

_TRIM_COMMAND = "systemTrimNativeHeap"


def release_memory() -> None:
    """Release this Python process's freed memory to the OS."""
    pa.default_memory_pool().release_unused()
    # NumPy and the tokenizers allocate through libc. Only glibc provides malloc_trim.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def release_driver_memory(spark: SparkSession) -> None:
    """Release the driver's freed Python memory and JVM native (off-heap) memory to the OS.

    Each malloc arena stays at the peak size that any JVM thread needed from it. These peaks accumulate over a job
    with many actions and are not limited by ``spark.driver.memory``. The JVM step is skipped if the trim command is
    unavailable or not permitted.
    """
    release_memory()
    with suppress(Py4JError):
        _run_diagnostic_command(spark, _TRIM_COMMAND)


def _run_diagnostic_command(spark: SparkSession, command: str) -> str:
    """Run a ``jcmd`` diagnostic command in the driver JVM and return its output."""
    java_lang = spark._jvm.java.lang
    jmx = spark._jvm.javax.management

    def to_java_array(element_class: JavaClass, *items: object) -> JavaArray:
        java_array = spark.sparkContext._gateway.new_array(element_class, len(items))
        for index, item in enumerate(items):
            java_array[index] = item
        return java_array

    # Py4J cannot access the implementation class, so look up the method on the interface by reflection.
    param_types = (
        "javax.management.ObjectName",
        "java.lang.String",
        "[Ljava.lang.Object;",
        "[Ljava.lang.String;",
    )
    load_class = java_lang.Class.forName
    invoke_method = load_class("javax.management.MBeanServer").getMethod(
        "invoke", to_java_array(java_lang.Class, *map(load_class, param_types))
    )
    mbean_name = jmx.ObjectName("com.sun.management:type=DiagnosticCommand")
    mbean_server = java_lang.management.ManagementFactory.getPlatformMBeanServer()
    return invoke_method.invoke(
        mbean_server, to_java_array(java_lang.Object, mbean_name, command, None, None)
    )
